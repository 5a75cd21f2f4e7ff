SELECT
    rule_name, count(*) AS checked_rows, count(*) FILTER (is_broken) AS violations,
    min(entry_id) FILTER (is_broken) AS first_entry_id, violations = 0 AS passed
FROM (
    SELECT
        entry_id,
        unnest(['not_null:client_callerid', 'not_null:toll_dialed', 'not_null:campaign_id',
            'not_null:practice_id', 'not_null:lead_delivery_date', 'not_null:lead_delivery_code',
            'domain:lead_delivery_code', 'unique:entry_id']) AS rule_name,
        unnest([client_callerid IS NULL, toll_dialed IS NULL, campaign_id IS NULL,
            practice_id IS NULL, lead_delivery_date IS NULL, lead_delivery_code IS NULL,
            lead_delivery_code NOT IN ('AF', 'BB', 'DT'), copy_no > 1]) AS is_broken
    FROM (SELECT *, row_number() OVER (PARTITION BY entry_id) AS copy_no FROM ledger_entries)
)
GROUP BY rule_name
