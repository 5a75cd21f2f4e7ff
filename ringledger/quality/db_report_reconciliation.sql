SELECT
    call_date, count(*) FILTER (in_db AND in_reports) AS in_both,
    count(*) FILTER (in_reports IS NULL) AS only_in_db,
    count(*) FILTER (in_db IS NULL) AS only_in_reports
FROM (
    SELECT DISTINCT call_date, connected, number_orig, number_dial, true AS in_db
    FROM {{recent_db_calls}}
    WHERE COLUMNS(['connected', 'number_orig', 'number_dial']) IS NOT NULL
)
FULL JOIN (
    SELECT DISTINCT call_date, connected, number_orig, number_dial, true AS in_reports
    FROM {{clean_calls}}
    WHERE connected > TIMESTAMPTZ '2023-03-22 00:00:00-05'
) USING (call_date, connected, number_orig, number_dial)
GROUP BY call_date
