SELECT
    att_af_acct AS af_group, call_date AS connect_date,
    strftime(att_connected, '%H:%M:%S') AS connect_time, att_callerid AS caller_number,
    toll_af_acct AS toll_dialed, att_caller_state,
    {{distinct_values(delivery_code)}} AS deliveries,
    {{distinct_values(practice_id)}} AS practice_ids,
    {{distinct_values(af_practice)}} AS clients,
    {{distinct_values(client_lead_id)}} AS client_lead_ids,
    {{distinct_values(client_comp_name)}} AS client_comp_name,
    {{distinct_values(caller_phone)}} AS caller_phone_given,
    {{distinct_values(caller_name)}} AS caller_name,
    {{distinct_values(lead_delivery_date)}} AS lead_delivery_dates,
    {{distinct_values(processed)}} AS processed,
    {{distinct_values(af_dispo)}} AS af_dispos,
    {{distinct_values(af_logs)}} AS af_logs
FROM {{call_deliveries}}
GROUP BY ALL
