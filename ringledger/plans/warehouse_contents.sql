SELECT object_name, kind, row_count, vintage
FROM (
    SELECT 'att_data', 'table', count(*) FROM {{clean_calls}}
    UNION ALL SELECT 'af_message_data', 'table', count(*) FROM {{clean_messages}}
    UNION ALL SELECT 'd_practice', 'table', count(*) FROM {{clean_practices}}
    UNION ALL SELECT 'f_lead_email_form', 'table', count(*) FROM {{clean_form_leads}}
    UNION ALL SELECT 'prior_billables', 'table', count(*) FROM {{clean_history}}
    UNION ALL SELECT 'lead_deliveries', 'view', count(*) FROM {{lead_deliveries}}
    UNION ALL SELECT 'call_deliveries', 'view', count(*) FROM {{call_deliveries}}
    UNION ALL SELECT 'call_summary', 'view', count(*) FROM {{call_summary}}
    UNION ALL SELECT 'delivery_history', 'view', count(*) FROM {{delivery_history}}
    UNION ALL SELECT 'billable_leads', 'view', count(*) FROM {{billable_leads}}
) objects (object_name, kind, row_count)
LEFT JOIN {{feed_vintages}} ON feed = object_name
