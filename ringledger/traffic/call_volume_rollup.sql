SELECT
    CAST(3 - bit_count(grouping(acct_af, call_month, state)) AS INT) AS detail_level,
    acct_af, call_month, state, count(*) AS call_count, count(DISTINCT number_orig) AS caller_count,
    CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_seconds,
    avg(duration_seconds) AS mean_seconds
FROM (SELECT *, {{month_start(call_date)}} AS call_month FROM {{clean_calls}})
GROUP BY ROLLUP (acct_af, call_month, state)
HAVING count(*) > 0
