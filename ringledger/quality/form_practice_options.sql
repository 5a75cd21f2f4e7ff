SELECT
    page_id, CAST(generate_subscripts(options, 1) AS INT) AS option_no,
    unnest(options) AS option_value
FROM (
    SELECT page_id, list_filter(
        regexp_extract_all(html, '<option value="([^"]*)"', 1), lambda found: found <> ''
    ) AS options
    FROM form_pages
)
