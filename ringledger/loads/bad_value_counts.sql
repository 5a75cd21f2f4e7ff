WITH checked (source_table, column_name, raw, is_unread) AS (
    SELECT 'form_leads', 'date_submitted', date_submitted,
        {{read_date_time(date_submitted)}} IS NULL FROM form_leads
    UNION ALL SELECT 'form_leads', 'af_acct', af_acct,
        {{read_number(af_acct)}} IS NULL FROM form_leads
    UNION ALL SELECT 'form_leads', 'af_msg_id', af_msg_id,
        {{read_phone_digits(af_msg_id)}} IS NULL FROM form_leads
    UNION ALL SELECT 'practice_sheet', 'af_acct', af_acct,
        {{read_number(af_acct)}} IS NULL FROM practice_sheet
    UNION ALL SELECT
        'history_rows',
        unnest(['callerid', 'toll', 'af_acct', 'call_date', 'lead_delivery_date', 'processed']),
        unnest([callerid, toll, af_acct, call_date, lead_delivery_date, processed]),
        unnest([read_callerid IS NULL, read_toll IS NULL, read_af_acct IS NULL,
            read_call_date IS NULL, read_delivery_date IS NULL, read_processed IS NULL])
    FROM {{parsed_history}}
), counted AS (
    SELECT
        source_table, column_name,
        count(raw) FILTER (is_unread) AS bad_values, min(raw) FILTER (is_unread) AS least_bad_value
    FROM checked
    GROUP BY ALL
)
SELECT *, sum(bad_values) OVER (PARTITION BY source_table) = 0 AS load_passes FROM counted
