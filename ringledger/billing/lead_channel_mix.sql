SELECT
    af_acct, first_code, count(*) AS lead_count, count(*) FILTER (codes > 1) AS multi_channel_leads,
    count(*) / sum(count(*)) OVER (PARTITION BY af_acct) AS account_share
FROM (
    SELECT
        af_acct, count(DISTINCT delivery_code) AS codes,
        first(delivery_code ORDER BY
            lead_delivery_date, processed NULLS LAST, delivery_code NULLS LAST) AS first_code
    FROM {{delivery_history}}
    GROUP BY af_acct, callerid, practice_id
)
GROUP BY af_acct, first_code
