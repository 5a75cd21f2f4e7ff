SELECT
    id, CASE WHEN len(instants) = 1 THEN instants[1] END AS connected,
    CAST(c.connected AS DATE) AS call_date, duration AS duration_seconds,
    {{read_number(c.number_orig)}} AS number_orig,
    {{read_number(c.number_dial)}} AS number_dial,
    {{read_number(c.number_term)}} AS number_term,
    disconnect_code, zip, state, created, af_acct AS acct_af, c.connected AS wall_clock
FROM (SELECT *, {{instants_showing(connected)}} AS instants FROM inbound_calls) c
LEFT JOIN {{toll_account_map}} ON toll = {{read_number(c.number_dial)}}
