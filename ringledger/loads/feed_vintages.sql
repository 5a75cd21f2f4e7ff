SELECT
    feed, count(file_path) AS file_count,
    date_trunc('second', {{to_wall_clock(max(modified))}}) AS vintage
FROM (VALUES ('att_data'), ('af_message_data')) feeds (feed)
LEFT JOIN {{feed_files}} USING (feed)
GROUP BY feed
