SELECT
    recording_id, count(*) AS copies, min(file_path) AS first_file, max(file_path) AS last_file,
    list_where(['acct', 'call_date', 'callerid', 'practice_id'], [
        count(DISTINCT [acct]) > 1, count(DISTINCT [call_date]) > 1,
        count(DISTINCT [callerid]) > 1, count(DISTINCT [practice_id]) > 1]) AS differing
FROM {{clean_messages}}
WHERE recording_id IS NOT NULL
GROUP BY recording_id
HAVING count(*) > 1
