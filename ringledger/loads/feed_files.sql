SELECT
    file_path,
    CASE WHEN file_name LIKE '%.tab.gz' THEN 'att_data' ELSE 'af_message_data' END AS feed,
    file_name,
    CASE WHEN file_name LIKE '%.tab.gz' THEN {{report_account(file_path)}}
        ELSE {{workbook_account(file_path)}} END AS acct,
    modified, size_bytes
FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM lake_files)
WHERE file_name LIKE '%.tab.gz' OR file_name LIKE 'messages%.xlsx'
