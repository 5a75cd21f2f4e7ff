SELECT lead_ref_id AS client_lead_id, lead_company AS client_company, leads.*
FROM {{billable_leads}} leads JOIN {{clean_practices}} USING (practice_id)
