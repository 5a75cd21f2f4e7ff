TRY_CAST(regexp_extract(string_split($1, '/')[-1], '([0-9]{4,5}) - ', 1) AS BIGINT)
