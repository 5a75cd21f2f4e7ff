SELECT
    practice_id, {{month_start(lead_delivery_date)}} AS delivery_month, count(*) AS delivery_count,
    count(*) FILTER (place = 1) AS new_leads, count(*) FILTER (place > 1) AS repeat_count,
    count(*) FILTER (lead_delivery_date >= DATE '2022-11-04' AND first_date < DATE '2022-11-04')
        AS blocked_by_history
FROM (
    SELECT *, row_number() OVER by_date AS place, min(lead_delivery_date) OVER by_date AS first_date
    FROM {{delivery_history}}
    WINDOW by_date AS (PARTITION BY af_acct, callerid, practice_id ORDER BY lead_delivery_date)
)
GROUP BY ALL
