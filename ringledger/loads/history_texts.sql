SELECT
    nullif(nullif(nullif(nullif(COLUMNS(* EXCLUDE (af_prac_id)), ''), 'NA'), 'N/A'), 'null'),
    af_prac_id
FROM history_rows
