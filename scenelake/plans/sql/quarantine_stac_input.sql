WITH
-- include: items
, judged AS (
    SELECT page_id, item_index, id, CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN NOT regexp_matches('_' || replace(id, '.SAFE', '') || '_', '_T[^_]{5}_') THEN 'no_tile'
        WHEN acquisition_time IS NULL THEN 'no_time'
        WHEN coalesce(json_extract_string(item, '$.geometry.type'), '')
            NOT IN ('Polygon', 'MultiPolygon') THEN 'no_footprint'
        WHEN cloud_cover IS NULL THEN 'no_cloud_cover'
    END AS reason
    FROM items
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, -1, NULL, 'bad_page'
FROM replies
WHERE json_type(body, '$.features') IS DISTINCT FROM 'ARRAY'
    AND json_type(body, '$.collections') IS DISTINCT FROM 'ARRAY'
