TRY_CAST(regexp_extract(regexp_replace($1, '[^0-9]', '', 'g'), '^[0-9]{1,18}$') AS BIGINT)
