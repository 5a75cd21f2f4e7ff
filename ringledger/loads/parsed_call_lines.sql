WITH typed AS (
    SELECT
        file_path, line_no, connected_date, connected_time, state,
        r.number_orig AS raw_orig, r.number_dial AS raw_dial, r.number_term AS raw_term,
        {{read_date(connected_date)}} AS call_date,
        CASE WHEN regexp_full_match(connected_time, ' *([01]?\d|2[0-3]):[0-5]\d:[0-5]\d *')
            THEN TRY_CAST(trim(connected_time) AS TIME) END AS time_of_day,
        {{read_number(r.number_orig)}} AS number_orig,
        {{read_number(r.number_dial)}} AS number_dial,
        {{read_number(r.number_term)}} AS number_term,
        CASE WHEN regexp_full_match(duration, ' *\d\d?(:[0-5]\d){1,2} *')
            THEN CAST(epoch(TRY_CAST(trim(duration) AS INTERVAL)) AS BIGINT)
            END AS duration_seconds,
        {{read_number(r.dispo_code)}} AS dispo_code
    FROM carrier_rows r
    WHERE line_no > 3
        AND connected_date NOT IN ('', ' ', 'TOTAL')
        AND file_path NOT IN (
            SELECT file_path FROM carrier_rows
            WHERE line_no = 1 AND contains(first_cell, 'No records found for report'))
), zoned AS (
    SELECT *, {{instants_showing((call_date + time_of_day))}} AS instants FROM typed
)
SELECT
    * EXCLUDE (instants),
    coalesce(instants[1], timezone('UTC', call_date + time_of_day + INTERVAL 6 HOUR)) AS connected,
    CASE
        WHEN call_date IS NULL THEN 'bad_date'
        WHEN time_of_day IS NULL THEN 'bad_time'
        WHEN number_orig IS NULL THEN 'bad_number_orig'
        WHEN number_dial IS NULL THEN 'bad_number_dial'
        WHEN number_term IS NULL THEN 'bad_number_term'
        WHEN len(instants) = 0 THEN 'skipped_time'
        WHEN len(instants) = 2 THEN 'repeated_time'
    END AS reason
FROM zoned
