SELECT client, row_number() OVER (ORDER BY client) AS ordinal, count(*) AS message_count
FROM {{clean_messages}}
WHERE client IS NOT NULL
GROUP BY client
