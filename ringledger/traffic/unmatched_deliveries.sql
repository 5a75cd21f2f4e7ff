SELECT
    af_acct, callerid, count(*) AS delivery_count, min(lead_delivery_date) AS first_delivery_date,
    {{distinct_values(practice_id)}} AS practice_ids,
    {{distinct_values(delivery_code)}} AS delivery_codes,
    callerid IN (SELECT number_orig FROM {{clean_calls}}) AS has_other_calls
FROM {{lead_deliveries}} ANTI JOIN {{clean_calls}} ON number_orig = callerid AND acct_af = af_acct
GROUP BY af_acct, callerid
