WITH pieces AS (
    SELECT file_path, string_split(log_text, '==>>' || chr(10))[:-2] AS records FROM log_files
), cut AS (
    SELECT
        file_path, generate_subscripts(records, 1) AS record_no,
        string_split(unnest(records), '|') AS field
    FROM pieces
)
SELECT
    file_path, record_no,
    CASE WHEN regexp_full_match(field[1], '\d{4}\.\d\d\.\d\d/\d\d\.\d\d\.\d\d')
        THEN try_strptime(field[1], '%Y.%m.%d/%H.%M.%S') END AS asctime,
    field[2] AS name, field[3] AS module,
    TRY_CAST(regexp_extract(field[4], '^[0-9]{1,18}$') AS BIGINT) AS process,
    TRY_CAST(regexp_extract(field[5], '^[0-9]{1,18}$') AS BIGINT) AS thread,
    field[6] AS func_name,
    CASE WHEN field[7] LIKE '[%]' THEN field[7][2:-2] ELSE field[7] END AS levelname,
    CASE WHEN len(field) > 7 THEN array_to_string(field[8:], '|') END AS message
FROM cut
WHERE NOT (record_no = 1 AND starts_with(field[1], '%(asctime)s'))
