SELECT *, CASE WHEN len(instants) = 1 THEN instants[1] END AS read_processed
FROM (
    SELECT *, {{instants_showing(wall_clock)}} AS instants
    FROM (
        SELECT
            *,
            {{read_number(callerid)}} AS read_callerid,
            {{read_number(toll)}} AS read_toll,
            {{read_number(af_acct)}} AS read_af_acct,
            CAST({{read_date_time(call_date)}} AS DATE) AS read_call_date,
            CAST({{read_date_time(lead_delivery_date)}} AS DATE) AS read_delivery_date,
            {{read_date_time(processed)}} AS wall_clock
        FROM {{history_texts}}
    )
)
