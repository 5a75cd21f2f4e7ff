SELECT
    af_acct, callerid, practice_id, count(*) FILTER (is_live) AS dropped_live,
    count(*) FILTER (NOT is_live) AS dropped_history, min(lead_delivery_date) AS first_dropped_date
FROM (
    SELECT af_acct, callerid, practice_id, lead_delivery_date, true AS is_live
    FROM {{lead_deliveries}} WHERE lead_delivery_date < DATE '2022-11-04'
    UNION ALL
    SELECT af_acct, callerid, af_prac_id, lead_delivery_date, false
    FROM {{clean_history}} WHERE lead_delivery_date >= DATE '2022-11-04'
) dropped
ANTI JOIN {{billing_keys}} billed
    ON billed.af_acct IS NOT DISTINCT FROM dropped.af_acct
    AND billed.callerid IS NOT DISTINCT FROM dropped.callerid
    AND billed.practice_id IS NOT DISTINCT FROM dropped.practice_id
GROUP BY ALL
