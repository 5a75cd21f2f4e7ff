SELECT
    unnest(['callerid', 'delivery_code', 'practice', 'caller_name', 'how_sent', 'toll',
        'call_date', 'lead_delivery_date', 'processed', 'af_acct', 'af_prac_id']) AS column_name,
    unnest(['bigint', 'string', 'string', 'string', 'string', 'bigint',
        'date', 'date', 'timestamp', 'bigint', 'bigint']) AS data_type,
    count(*) AS row_count,
    unnest([count(callerid), count(delivery_code), count(practice), count(caller_name),
        count(how_sent), count(toll), count(call_date), count(lead_delivery_date),
        count(processed), count(af_acct), count(af_prac_id)]) AS non_null_count
FROM {{clean_history}}
