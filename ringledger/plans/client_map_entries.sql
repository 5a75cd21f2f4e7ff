SELECT 'practices' AS lookup_name, column_name, row_no AS entry_key, entry_value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {{clean_practices}})
UNPIVOT (entry_value FOR column_name IN (
    af_practice, practice_id, af_acct, lead_ref_id, client_id, lead_company, status,
    lead_email_form))
UNION ALL
SELECT 'tolls', 'af_acct', CAST(toll AS VARCHAR), CAST(af_acct AS VARCHAR)
FROM {{toll_account_map}}
WHERE af_acct IS NOT NULL
