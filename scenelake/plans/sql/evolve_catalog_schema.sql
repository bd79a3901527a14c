WITH
-- include: items
, widened AS (
    SELECT id, collection, NULL AS platform, NULL AS baseline FROM scene_catalog
    UNION ALL
    SELECT
        id,
        collection,
        json_extract_string(item, '$.properties.platform'),
        json_extract_string(item, '$.properties."processing:version"')
    FROM latest_items
    WHERE id NOT IN (SELECT id FROM scene_catalog)
)
SELECT collection, platform, baseline, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM widened
GROUP BY ALL
