WITH leads AS (
    SELECT
        callerid, practice_id, count(*) FILTER (first_date >= DATE '2022-11-04') AS lead_count,
        min(first_date) < DATE '2022-11-04' AS is_old
    FROM {{billing_keys}}
    WHERE callerid IS NOT NULL AND practice_id IS NOT NULL
    GROUP BY callerid, practice_id
), charges AS (
    SELECT client_callerid AS callerid, practice_id, count(*) AS charge_count
    FROM {{posted_ledger}}
    WHERE lead_delivery_date >= TIMESTAMP '2022-11-04'
    GROUP BY ALL
)
SELECT
    callerid, practice_id, coalesce(lead_count, 0) AS due, coalesce(charge_count, 0) AS booked,
    CASE WHEN booked < due THEN 'underbilled' ELSE 'overbilled' END AS finding,
    coalesce(is_old, false) AS in_old_books
FROM leads FULL JOIN charges USING (callerid, practice_id)
WHERE due <> booked
