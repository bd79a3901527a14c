WITH wanted AS (
    SELECT DISTINCT id, unnest(['B04', 'B08', 'B11', 'B12', 'SCL']) AS band FROM scene_catalog
),
images AS (
    SELECT
        id,
        asset.key[:3] AS band,
        try_cast(asset.key[5:-2] AS INTEGER) AS resolution_m,
        asset.value.href AS href
    FROM (SELECT id, unnest(map_entries(assets)) AS asset FROM scene_catalog)
    WHERE regexp_full_match(asset.key, '..._[0-9]{1,4}m') AND asset.value.href IS NOT NULL
)
SELECT id, band, resolution_m, href, href IS NULL AS missing
FROM wanted LEFT JOIN images USING (id, band)
QUALIFY row_number() OVER (PARTITION BY id, band ORDER BY resolution_m, href) = 1
