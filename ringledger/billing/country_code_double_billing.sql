SELECT
    plain.af_acct, plain.callerid, plain.practice_id, plain.first_date AS billed_plain,
    prefixed.first_date AS billed_with_code
FROM {{billing_keys}} plain
JOIN {{billing_keys}} prefixed
    ON CAST(prefixed.callerid AS VARCHAR) = '1' || plain.callerid
    AND prefixed.af_acct IS NOT DISTINCT FROM plain.af_acct
    AND prefixed.practice_id IS NOT DISTINCT FROM plain.practice_id
WHERE regexp_full_match(CAST(plain.callerid AS VARCHAR), '[2-9][0-9]{9}')
