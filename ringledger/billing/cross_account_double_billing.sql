SELECT
    callerid, practice_id, list(af_acct ORDER BY first_date, af_acct) AS accounts,
    min(first_date) AS first_billed, max(first_date) AS last_billed, count(*) - 1 AS extra_charges
FROM {{billing_keys}}
WHERE COLUMNS(*) IS NOT NULL
GROUP BY callerid, practice_id
HAVING count(*) > 1
