SELECT *, CAST(sum(new_leads) OVER (
    PARTITION BY client_lead_id, client_company ORDER BY statement_month) AS BIGINT
) AS leads_to_date
FROM (
    SELECT
        client_lead_id, client_company,
        {{month_start(first_lead_delivery_date)}} AS statement_month,
        count(DISTINCT (af_acct, callerid, practice_id)) AS new_leads
    FROM {{client_billables}}
    WHERE first_lead_delivery_date >= DATE '2022-11-04'
    GROUP BY ALL
)
