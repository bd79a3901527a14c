WITH
-- include: listed
,
-- include: ingested
,
-- include: settings
, prepared AS (
    SELECT DISTINCT product_name, aoi_id, true AS is_prepared
    FROM scene_qa JOIN settings USING (config_hash)
    WHERE status = 'success' AND NOT mask_scl_in_raster AND target_resolution_m = 10
),
staged AS (
    SELECT *, cloud_cover <= 90 AS is_wanted, product_name IN (FROM ingested) AS is_ingested
    FROM listed LEFT JOIN prepared USING (product_name, aoi_id)
)
SELECT
    aoi_id,
    count(DISTINCT product_name) AS n_indexed,
    count(DISTINCT product_name) FILTER (is_wanted) AS n_wanted,
    count(DISTINCT product_name) FILTER (is_wanted AND is_ingested) AS n_ingested,
    n_wanted - n_ingested AS n_pending,
    count(DISTINCT product_name) FILTER (is_wanted AND is_ingested AND is_prepared) AS n_prepared
FROM aois LEFT JOIN staged USING (aoi_id)
GROUP BY aoi_id
