WITH RECURSIVE links AS (
    SELECT callerid, TRY_CAST(regexp_extract(
        regexp_replace(caller_phone, '[^0-9]', '', 'g'), '^1?([2-9][0-9]{9})$', 1) AS BIGINT
    ) AS given
    FROM {{lead_deliveries}}
), edges (here, there) AS (
    SELECT callerid, coalesce(given, callerid) FROM links
    UNION SELECT coalesce(given, callerid), callerid FROM links
), reached (origin, phone_number) AS (
    SELECT here, here FROM edges GROUP BY here HAVING here <= min(there)
    UNION SELECT origin, there FROM reached JOIN edges ON here = phone_number WHERE there > origin
)
SELECT phone_number, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY phone_number
