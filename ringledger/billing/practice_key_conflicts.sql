SELECT
    *,
    (SELECT count(*) FROM {{billing_keys}} k WHERE k.practice_id = p.practice_id) AS billing_keys,
    (SELECT count(*) - count(DISTINCT (af_acct, callerid)) FROM {{client_billables}} c
        WHERE c.practice_id = p.practice_id) AS surplus_rows
FROM (
    SELECT
        practice_id, list(row_no ORDER BY row_no) AS row_nos,
        count(DISTINCT [af_practice]) AS name_count
    FROM {{clean_practices}}
    WHERE practice_id IS NOT NULL
    GROUP BY practice_id
    HAVING count(*) > 1
) p
