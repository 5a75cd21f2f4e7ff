SELECT * EXCLUDE (file_path) FROM {{sourced_deliveries}}
