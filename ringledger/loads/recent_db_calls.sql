SELECT * EXCLUDE (wall_clock) FROM {{clean_db_calls}} WHERE wall_clock > TIMESTAMP '2023-03-22'
