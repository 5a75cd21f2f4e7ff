SELECT
    {{read_date_time(date_submitted)}} AS submitted,
    {{read_number(f.af_acct)}} AS af_acct,
    lead_name, lead_phone, city,
    {{read_phone_digits(f.af_msg_id)}} AS af_msg_id,
    send_to_emails, CAST(submitted AS DATE) AS lead_delivery_date, practice_id
FROM form_leads f LEFT JOIN {{form_label_map}} ON label = practice
