WITH arrivals AS (
    SELECT feed, acct, CAST({{to_wall_clock(modified)}} AS DATE) AS day
    FROM {{feed_files}}
    WHERE acct IS NOT NULL
), missing AS (
    SELECT feed, acct,
        CAST(unnest(generate_series(min(day), DATE '2023-04-01', INTERVAL 1 DAY)) AS DATE) AS day
    FROM arrivals
    GROUP BY feed, acct
    EXCEPT SELECT * FROM arrivals
)
SELECT
    feed, acct, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INT) AS gap_days,
    max(day) = DATE '2023-04-01' AS is_open
FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY feed, acct ORDER BY day) AS INT) AS run
    FROM missing
)
GROUP BY feed, acct, run
