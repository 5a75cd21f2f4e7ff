SELECT
    min(lead_delivery_date) AS first_lead_delivery_date, af_acct, callerid,
    {{distinct_values(caller_name)}} AS caller_names,
    practice_id, af_practice,
    {{distinct_values(caller_phone)}} AS caller_phones,
    {{distinct_values(lead_delivery_date)}} AS lead_delivery_dates,
    {{distinct_values(delivery_code)}} AS delivery_codes,
    {{distinct_values(processed)}} AS processed,
    {{distinct_values(af_dispo)}} AS af_dispos,
    {{distinct_values(af_logs)}} AS af_logs
FROM {{delivery_history}}
LEFT JOIN (SELECT practice_id, af_practice FROM {{clean_practices}}) USING (practice_id)
GROUP BY ALL
