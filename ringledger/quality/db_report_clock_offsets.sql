SELECT call_date, offset_seconds, count(*) AS call_count
FROM (
    SELECT db.call_date, first(seconds ORDER BY abs(seconds), seconds) AS offset_seconds
    FROM (
        SELECT db.*, date_sub('second', db.connected, reported.connected) AS seconds
        FROM {{recent_db_calls}} db
        LEFT JOIN {{clean_calls}} reported
            ON reported.number_orig = db.number_orig AND reported.number_dial = db.number_dial
            AND reported.connected >= db.connected - INTERVAL 10 SECOND
            AND reported.connected <= db.connected + INTERVAL 10 SECOND
    ) db
    WHERE COLUMNS(['connected', 'number_orig', 'number_dial']) IS NOT NULL
    GROUP BY call_date, connected, number_orig, number_dial
)
GROUP BY ALL
