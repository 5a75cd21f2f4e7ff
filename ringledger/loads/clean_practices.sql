SELECT
    row_no, af_practice, af_prac_id AS practice_id, {{read_number(s.af_acct)}} AS af_acct,
    lead_ref_id, client_id, lead_company, status, lead_email_form
FROM practice_sheet s
WHERE coalesce(af_practice, s.af_acct, lead_company, status, lead_email_form) IS NOT NULL
    OR coalesce(af_prac_id, lead_ref_id, client_id) IS NOT NULL
