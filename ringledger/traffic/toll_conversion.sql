SELECT
    *, converted_callers / caller_count AS conversion_rate,
    CAST(rank() OVER (PARTITION BY call_month ORDER BY converted_callers DESC) AS INT) AS month_rank
FROM (
    SELECT
        number_dial, {{month_start(call_date)}} AS call_month, acct_af, count(*) AS call_count,
        count(DISTINCT number_orig) AS caller_count, count(DISTINCT callerid) AS converted_callers
    FROM {{clean_calls}}
    LEFT JOIN (SELECT DISTINCT callerid, af_acct FROM {{lead_deliveries}})
        ON number_orig = callerid AND acct_af = af_acct
    GROUP BY ALL
)
