WITH history AS (
    SELECT af_acct, callerid, af_prac_id AS practice_id, lead_delivery_date, true AS known
    FROM {{clean_history}} WHERE lead_delivery_date < DATE '2022-11-04'
    UNION ALL
    SELECT af_acct, callerid, practice_id, lead_delivery_date, CASE
        WHEN delivery_code = 'IH' THEN processed < TIMESTAMP '2023-02-01'
        ELSE modified < TIMESTAMPTZ '2023-02-01 00:00:00-06' END
    FROM {{sourced_deliveries}} LEFT JOIN lake_files USING (file_path)
    WHERE lead_delivery_date >= DATE '2022-11-04'
), leads AS (
    SELECT
        af_acct, callerid, practice_id, count(*) FILTER (known) AS old_count, count(*) AS new_count,
        min(lead_delivery_date) FILTER (known) AS old_first_date,
        min(lead_delivery_date) AS new_first_date
    FROM history
    GROUP BY ALL
)
SELECT
    af_acct, callerid, practice_id,
    CASE WHEN old_count = 0 THEN 'new' WHEN new_first_date < old_first_date THEN 'backdated'
        ELSE 'repeat' END AS change_kind,
    old_count, new_count, old_first_date, new_first_date
FROM leads
WHERE old_count <> new_count
