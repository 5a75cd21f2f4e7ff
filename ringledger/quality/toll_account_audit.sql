SELECT
    number_dial, file_acct, acct_af,
    CASE WHEN acct_af IS NULL THEN 'unmapped' ELSE 'mismatch' END AS problem,
    count(*) AS call_count, min(call_date) AS first_call_date, max(call_date) AS last_call_date
FROM (SELECT *, {{report_account(file_path)}} AS file_acct FROM {{clean_calls}})
WHERE acct_af IS NULL OR acct_af <> file_acct
GROUP BY ALL
