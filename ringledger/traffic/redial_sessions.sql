WITH paused AS (
    SELECT *, epoch(connected) - lag(epoch(connected))
        OVER (PARTITION BY acct_af, number_orig ORDER BY connected) AS pause
    FROM {{clean_calls}}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
        OVER (PARTITION BY acct_af, number_orig ORDER BY connected) AS session_no
    FROM paused
)
SELECT
    acct_af, number_orig, min(connected) AS session_start, max(connected) AS last_call,
    count(*) AS call_count, count(DISTINCT number_dial) AS toll_count,
    CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_seconds
FROM numbered
GROUP BY acct_af, number_orig, session_no
