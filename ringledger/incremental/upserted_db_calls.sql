SELECT
    id, connected, call_date, duration_seconds, number_orig, number_dial, acct_af,
    min(run) AS first_run, max(run) AS last_run
FROM (
    SELECT *, unnest([DATE '2023-03-18', DATE '2023-03-25', DATE '2023-04-01']) AS run
    FROM {{clean_db_calls}}
)
WHERE created < run AND wall_clock > run - 10
GROUP BY ALL
