SELECT
    offered.*, decoded.practice_id,
    decoded.label IS NULL AND undecoded.label IS NOT NULL AS needs_decoding
FROM (
    SELECT
        option_value,
        option_value.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&#39;', '''').replace('&amp;', '&') AS label,
        count(DISTINCT page_id) AS page_count, max(fetched) AS last_fetched
    FROM {{form_practice_options}} JOIN form_pages USING (page_id)
    GROUP BY option_value
) offered
LEFT JOIN {{form_label_map}} decoded ON decoded.label = offered.label
LEFT JOIN {{form_label_map}} undecoded ON undecoded.label = offered.option_value
