SELECT
    file_path,
    count(*) FILTER (line_no = 1 AND contains(first_cell, 'No records found for report')) > 0
        AS no_records,
    count(*) AS total_lines,
    count(*) FILTER (place IS NULL) AS skipped_lines,
    count(reason) AS rejected_lines,
    count(*) FILTER (reason IS NULL AND place > 1) AS repeated_lines,
    count(*) FILTER (reason IS NULL AND place = 1) AS loaded_lines
FROM carrier_rows LEFT JOIN {{ranked_call_lines}} USING (file_path, line_no)
GROUP BY file_path
