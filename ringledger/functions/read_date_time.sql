CASE WHEN regexp_full_match($1, ' *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]('
        || '([01]?\d|2[0-3])(:[0-5]\d){1,2}|(0?[1-9]|1[0-2])(:[0-5]\d){1,2} [AP]M))? *')
    THEN try_strptime(replace(trim($1, ' '), 'T', ' '), [
        '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
        '%Y-%m-%d %I:%M %p', '%Y-%m-%d %I:%M:%S %p',
        '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
        '%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p']) END
