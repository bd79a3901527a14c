WITH
-- include: listed
,
-- include: ingested
,
-- include: settings
, wanted AS (
    SELECT DISTINCT product_name, aoi_id, unnest((SELECT list(config_hash) FROM settings)) AS config_hash
    FROM listed SEMI JOIN ingested USING (product_name)
    WHERE aoi_id IS NOT NULL
    EXCEPT
    SELECT product_name, aoi_id, config_hash FROM scene_qa WHERE status = 'success'
)
SELECT product_name, aoi_id, config_hash, mask_scl_in_raster, target_resolution_m
FROM wanted JOIN settings USING (config_hash)
