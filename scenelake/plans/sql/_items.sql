replies AS (
    SELECT DISTINCT page_id, CASE WHEN json_valid(body) THEN body END AS body FROM stac_pages
),
raw_items AS (
    SELECT page_id, generate_subscripts(features, 1) - 1 AS item_index, unnest(features) AS item
    FROM (SELECT page_id, json_extract(body, '$.features[*]') AS features FROM replies)
),
item_texts AS (
    SELECT
        *,
        json_extract_string(item, '$.properties.datetime') AS time_text,
        json_extract_string(item, '$.properties."eo:cloud_cover"') AS cloud_text
    FROM raw_items
),
items AS (
    SELECT
        page_id,
        item_index::INTEGER AS item_index,
        item,
        json_extract_string(item, '$.id') AS id,
        json_extract_string(item, '$.collection') AS collection,
        CASE WHEN regexp_full_match(time_text, '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS acquisition_time,
        CASE WHEN regexp_full_match(cloud_text, '[-+\d.eE]+')
            THEN try_cast(cloud_text AS DOUBLE) END AS cloud_cover
    FROM item_texts
),
latest_items AS (
    SELECT * FROM items WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, item_index DESC) = 1
)
