WITH listings AS (
    SELECT
        page_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.collections[*]') AS entries
    FROM stac_pages
),
entries AS (
    SELECT page_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM listings
)
SELECT json_extract_string(entry, '$.id') AS id, json_extract_string(entry, '$.title') AS title
FROM entries
WHERE contains(lower(id), 'sentinel')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, place DESC) = 1
