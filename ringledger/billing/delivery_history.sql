SELECT * EXCLUDE (af_logs, caller_phone), af_logs, caller_phone
FROM (
    SELECT
        af_acct, lead_delivery_date, af_prac_id AS practice_id, callerid, caller_name,
        {{to_wall_clock(processed)}} AS processed, delivery_code
    FROM {{clean_history}}
    WHERE lead_delivery_date < DATE '2022-11-04'
    UNION ALL BY NAME
    SELECT * FROM {{lead_deliveries}} WHERE lead_delivery_date >= DATE '2022-11-04'
)
