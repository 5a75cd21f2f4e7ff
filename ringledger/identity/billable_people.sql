SELECT
    af_acct, coalesce(g.group_id, callerid) AS group_id, practice_id,
    {{distinct_values(callerid)}} AS callerids,
    min(lead_delivery_date) AS first_lead_delivery_date, count(*) AS delivery_count,
    count(DISTINCT callerid) - 1 AS extra_charges
FROM {{delivery_history}} LEFT JOIN {{caller_identity_groups}} g ON phone_number = callerid
WHERE callerid IS NOT NULL
GROUP BY ALL
