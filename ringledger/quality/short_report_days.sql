WITH calendar AS (
    SELECT acct_af, CAST(unnest(generate_series(
        min(call_date), (SELECT max(call_date) FROM {{clean_calls}}), INTERVAL 1 DAY
    )) AS DATE) AS call_date
    FROM {{clean_calls}}
    WHERE acct_af IS NOT NULL
    GROUP BY acct_af
), days AS (
    SELECT acct_af, call_date, count(line_no) AS call_count
    FROM calendar LEFT JOIN {{clean_calls}} USING (acct_af, call_date)
    GROUP BY ALL
)
SELECT today.acct_af, today.call_date, today.call_count, avg(earlier.call_count) AS usual_calls
FROM days today
JOIN days earlier
    ON earlier.acct_af = today.acct_af AND today.call_date - earlier.call_date IN (7, 14, 21, 28)
GROUP BY ALL
HAVING count(*) = 4 AND usual_calls - today.call_count > 3 * sqrt(usual_calls)
