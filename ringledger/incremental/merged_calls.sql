SELECT calls.*, first_batch
FROM {{clean_calls}} calls
JOIN (
    SELECT file_path, line_no, min({{month_start(timezone('UTC', modified))}}) OVER (
        PARTITION BY connected_date, connected_time, number_orig, number_dial) AS first_batch
    FROM {{parsed_call_lines}} LEFT JOIN lake_files USING (file_path)
    WHERE reason IS NULL
) USING (file_path, line_no)
