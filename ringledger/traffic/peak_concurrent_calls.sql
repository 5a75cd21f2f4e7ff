WITH calls AS (
    SELECT
        file_path, line_no, acct_af, call_date, connected, epoch(connected) AS opened,
        epoch(connected) + duration_seconds AS closed
    FROM {{clean_calls}}
    WHERE acct_af IS NOT NULL AND duration_seconds > 0
), hours_open AS (
    SELECT *, unnest(generate_series(opened::BIGINT // 3600, closed::BIGINT // 3600)) AS hour_no
    FROM calls
), loads AS (
    SELECT c.acct_af, c.call_date, c.connected, count(*) AS open_calls
    FROM calls c JOIN hours_open o
        ON o.acct_af = c.acct_af AND o.hour_no = c.opened::BIGINT // 3600
        AND o.opened <= c.opened AND c.opened < o.closed
    GROUP BY c.file_path, c.line_no, c.acct_af, c.call_date, c.connected
)
SELECT
    acct_af, call_date, max(open_calls) AS peak_calls,
    first(connected ORDER BY open_calls DESC, connected) AS peak_at
FROM loads
GROUP BY acct_af, call_date
