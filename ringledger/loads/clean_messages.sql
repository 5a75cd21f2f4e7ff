SELECT
    * EXCLUDE (unnamed) REPLACE (
        {{read_number(callerid)}} AS callerid,
        CASE call_for_ad WHEN 'Yes' THEN true WHEN 'No' THEN false END AS call_for_ad,
        {{read_number(zipcode)}} AS zipcode),
    {{workbook_account(file_path)}} AS acct,
    CAST(connected AS DATE) AS call_date
FROM message_rows
WHERE connected IS NOT NULL
