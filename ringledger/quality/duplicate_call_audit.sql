SELECT
    r.file_path, r.line_no, k.file_path AS kept_file_path, k.line_no AS kept_line_no,
    list_where(['dispo_code', 'duration_seconds', 'number_term', 'state'], [
        r.dispo_code IS DISTINCT FROM k.dispo_code,
        r.duration_seconds IS DISTINCT FROM k.duration_seconds,
        r.number_term IS DISTINCT FROM k.number_term,
        r.state IS DISTINCT FROM k.state]) AS differing
FROM {{ranked_call_lines}} r
JOIN {{ranked_call_lines}} k USING (connected_date, connected_time, number_orig, number_dial)
WHERE r.reason IS NULL AND k.reason IS NULL AND r.place > 1 AND k.place = 1
