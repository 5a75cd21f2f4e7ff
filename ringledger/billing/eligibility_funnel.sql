SELECT lead_source, coalesce(failure, 'kept') AS outcome, count(*) AS row_count
FROM (
    SELECT 'messages' AS lead_source, CASE
        WHEN connected IS NULL THEN 'no_date'
        WHEN coalesce(practice_id, 0) = 0 THEN 'no_practice'
        WHEN {{read_number(callerid)}} IS NULL THEN 'no_caller'
        WHEN connected < TIMESTAMP '2022-11-04' THEN 'before_cutover' END AS failure
    FROM message_rows
    UNION ALL
    SELECT 'forms', CASE
        WHEN practice_id IS NULL THEN 'no_practice'
        WHEN lead_name IS NULL THEN 'no_name'
        WHEN af_acct IS NULL THEN 'no_account'
        WHEN af_msg_id IS NULL THEN 'no_caller'
        WHEN lead_delivery_date IS NULL THEN 'no_date'
        WHEN lead_delivery_date < DATE '2022-11-04' THEN 'before_cutover' END
    FROM {{clean_form_leads}}
    UNION ALL
    SELECT 'history', CASE
        WHEN lead_delivery_date IS NULL THEN 'no_date'
        WHEN lead_delivery_date >= DATE '2022-11-04' THEN 'from_cutover' END
    FROM {{clean_history}}
)
GROUP BY ALL
