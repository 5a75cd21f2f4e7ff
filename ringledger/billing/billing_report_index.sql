SELECT
    row_number() OVER (ORDER BY first_lead_delivery_date DESC, af_acct NULLS LAST,
        callerid NULLS LAST, practice_id NULLS LAST, af_practice NULLS LAST) AS line_no,
    first_lead_delivery_date, af_acct, callerid, practice_id, af_practice
FROM {{billable_leads}}
