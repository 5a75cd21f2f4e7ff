SELECT
    feed,
    CAST(row_number() OVER (PARTITION BY feed ORDER BY modified DESC, file_path) AS INT) AS recency,
    file_path, file_name, strftime({{to_wall_clock(modified)}}, '%Y-%m-%d %H:%M:%S') AS vintage,
    modified > TIMESTAMPTZ '2023-04-01 08:00:00+00' AS is_fresh
FROM {{feed_files}}
QUALIFY recency <= 5
