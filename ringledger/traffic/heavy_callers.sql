SELECT number_orig, count(*) AS approx_calls, CAST(sum(count(*)) OVER () AS BIGINT) AS total_calls
FROM {{clean_calls}}
GROUP BY number_orig
QUALIFY approx_calls * 1000 >= total_calls
