SELECT
    af_acct AS acct_af, lag_days, count(*) AS call_count,
    sum(count(*)) OVER (PARTITION BY af_acct ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY af_acct) AS share_arrived
FROM (
    SELECT
        number_dial,
        CAST(CAST({{to_wall_clock(min(modified))}} AS DATE) - call_date AS INT) AS lag_days
    FROM {{parsed_call_lines}} JOIN lake_files USING (file_path)
    WHERE reason IS NULL
    GROUP BY connected_date, connected_time, number_orig, number_dial, call_date
)
LEFT JOIN {{toll_account_map}} ON toll = number_dial
GROUP BY af_acct, lag_days
