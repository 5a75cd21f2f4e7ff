SELECT
    af_acct, callerid, practice_id, delivery_code, processed, count(rang_at) AS earlier_calls,
    max(rang_at) AS call_time, first(toll ORDER BY rang_at DESC, toll) AS number_dial,
    date_sub('second', max(rang_at), processed) AS lag_seconds
FROM (SELECT *, row_number() OVER () AS delivery_no FROM {{lead_deliveries}})
LEFT JOIN (
    SELECT acct_af, number_orig, number_dial AS toll, {{to_wall_clock(connected)}} AS rang_at
    FROM {{clean_calls}}
) ON number_orig = callerid AND acct_af = af_acct AND rang_at <= processed
GROUP BY delivery_no, af_acct, callerid, practice_id, delivery_code, processed
