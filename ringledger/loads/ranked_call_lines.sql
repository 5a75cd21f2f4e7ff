SELECT *, row_number() OVER (
    PARTITION BY reason, connected_date, connected_time, number_orig, number_dial
    ORDER BY file_path, line_no) AS place
FROM {{parsed_call_lines}}
