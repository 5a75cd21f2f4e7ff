SELECT
    acct AS af_acct, call_date AS lead_delivery_date, practice_id, callerid, caller_name,
    phone AS caller_phone, connected AS processed, history AS af_logs, dispo AS af_dispo,
    'AF' AS delivery_code, file_path
FROM {{clean_messages}}
WHERE practice_id <> 0 AND callerid IS NOT NULL
UNION ALL BY NAME
SELECT
    * EXCLUDE (city, send_to_emails) RENAME (
        af_msg_id AS callerid, lead_name AS caller_name, lead_phone AS caller_phone,
        submitted AS processed),
    'IH' AS delivery_code
FROM {{clean_form_leads}}
WHERE COLUMNS(['af_acct', 'af_msg_id', 'lead_name', 'practice_id']) IS NOT NULL
