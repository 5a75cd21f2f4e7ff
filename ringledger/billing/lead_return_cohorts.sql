WITH visits AS (
    SELECT
        (af_acct, callerid, practice_id) AS billing_key, lead_delivery_date,
        min({{month_start(lead_delivery_date)}})
            OVER (PARTITION BY af_acct, callerid, practice_id) AS cohort_month
    FROM {{delivery_history}}
    WHERE callerid IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT billing_key) AS cohort_leads FROM visits GROUP BY ALL
)
SELECT
    cohort_month, CAST(date_diff('month', cohort_month, lead_delivery_date) AS INT) AS months_later,
    count(DISTINCT billing_key) AS active_leads, cohort_leads,
    active_leads / cohort_leads AS active_share
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_leads
