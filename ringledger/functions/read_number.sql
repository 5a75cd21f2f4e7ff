TRY_CAST(regexp_extract($1, '^ *([0-9]{1,18})(\.0)? *$', 1) AS BIGINT)
