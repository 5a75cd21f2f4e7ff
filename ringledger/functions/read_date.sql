CASE WHEN regexp_full_match($1, ' *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}) *')
    THEN CAST(try_strptime(trim($1, ' '), ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) END
