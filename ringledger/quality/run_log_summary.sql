SELECT
    CAST(asctime AS DATE) AS log_date, module, count(*) AS record_count,
    count(*) FILTER (levelname = 'WARNING') AS warning_count,
    count(*) FILTER (levelname IN ('ERROR', 'CRITICAL')) AS error_count,
    count(DISTINCT (file_path, process)) FILTER (process IS NOT NULL) AS process_count,
    first(message ORDER BY asctime DESC, file_path DESC, record_no DESC)
        FILTER (levelname IN ('ERROR', 'CRITICAL')) AS last_error
FROM {{log_records}}
WHERE asctime IS NOT NULL AND levelname IS NOT NULL
GROUP BY ALL
