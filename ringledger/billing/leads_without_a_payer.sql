SELECT
    practice_id,
    CASE
        WHEN practice_id IN (
            SELECT practice_id FROM {{clean_practices}} WHERE trim(status, ' ') != ''
        ) THEN 'not_active'
        WHEN practice_id IN (SELECT practice_id FROM {{clean_practices}}) THEN 'no_status'
        ELSE 'not_listed'
    END AS problem,
    count(*) AS lead_count, min(first_date) AS first_lead_date, max(first_date) AS last_lead_date
FROM {{billing_keys}}
ANTI JOIN (
    SELECT practice_id FROM {{clean_practices}} WHERE lower(trim(status, ' ')) = 'active'
) USING (practice_id)
WHERE first_date >= DATE '2022-11-04'
GROUP BY practice_id
