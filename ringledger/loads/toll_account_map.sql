SELECT toll, first(af_acct ORDER BY row_no DESC) AS af_acct, count(*) AS listings
FROM (
    SELECT row_no, {{read_number(toll)}} AS toll, {{read_number(af_acct)}} AS af_acct
    FROM toll_sheet
)
WHERE toll IS NOT NULL
GROUP BY toll
