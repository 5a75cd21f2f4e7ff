SELECT
    acct_af, number_orig, count(*) AS call_count,
    CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_seconds,
    min(connected) AS first_call, max(connected) AS last_call,
    first(number_dial ORDER BY connected DESC, number_dial) AS last_toll
FROM {{clean_calls}} ANTI JOIN {{lead_deliveries}} ON number_orig = callerid AND acct_af = af_acct
WHERE acct_af IS NOT NULL
GROUP BY acct_af, number_orig
