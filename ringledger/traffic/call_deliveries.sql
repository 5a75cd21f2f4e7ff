WITH calls AS (
    SELECT
        call_date, {{to_wall_clock(connected)}} AS att_connected, number_orig AS att_callerid,
        number_dial AS toll_af_acct, acct_af AS att_af_acct, state AS att_caller_state
    FROM {{clean_calls}}
), clients AS (
    SELECT practice_id, af_practice, lead_ref_id AS client_lead_id, lead_company AS client_comp_name
    FROM {{clean_practices}}
)
SELECT
    calls.*, practice_id, af_practice, client_lead_id, client_comp_name, lead_delivery_date,
    caller_phone, caller_name, delivery_code, processed, af_dispo, af_logs
FROM calls
FULL JOIN {{lead_deliveries}} ON att_callerid = callerid AND att_af_acct = af_acct
LEFT JOIN clients USING (practice_id)
