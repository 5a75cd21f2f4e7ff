SELECT
    read_callerid AS callerid, delivery_code, practice, caller_name, how_sent, read_toll AS toll,
    read_call_date AS call_date, coalesce(read_delivery_date, read_call_date) AS lead_delivery_date,
    read_processed AS processed, read_af_acct AS af_acct, af_prac_id
FROM {{parsed_history}}
