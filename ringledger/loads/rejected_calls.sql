SELECT
    file_path, line_no, reason, connected_date, connected_time,
    raw_orig AS number_orig, raw_dial AS number_dial, raw_term AS number_term
FROM {{parsed_call_lines}}
WHERE reason IS NOT NULL
