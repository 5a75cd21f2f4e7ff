SELECT row_number() OVER (ORDER BY batch_date, entry_id) AS id, * EXCLUDE (batch_date)
FROM (SELECT DISTINCT * FROM ledger_entries)
WHERE COLUMNS(* EXCLUDE (names)) IS NOT NULL AND lead_delivery_code IN ('AF', 'BB', 'DT')
