SELECT af_acct, callerid, practice_id, min(lead_delivery_date) AS first_date
FROM {{delivery_history}}
GROUP BY ALL
