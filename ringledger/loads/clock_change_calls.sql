SELECT
    file_path, line_no, connected, call_date, number_orig, number_dial, number_term,
    duration_seconds, dispo_code, state, af_acct AS acct_af, reason
FROM {{ranked_call_lines}} LEFT JOIN {{toll_account_map}} ON toll = number_dial
WHERE reason IN ('skipped_time', 'repeated_time') AND place = 1
