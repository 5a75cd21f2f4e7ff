TRY_CAST(regexp_extract(string_split($1, '/')[-1], '_([0-9]{1,18})\.', 1) AS BIGINT)
