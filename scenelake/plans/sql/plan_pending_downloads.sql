WITH
-- include: listed
,
-- include: ingested
SELECT
    aoi_id,
    product_name,
    tile_id,
    strftime(min(acquisition_time), '%Y_%m_%d') AS acquisition_date,
    '/lake/bronze/' || tile_id || '/' || acquisition_date || '/' || product_name AS product_dir,
    product_dir || '/' || product_name || '.zip' AS zip_path,
    product_dir || '/metadata.json' AS sidecar_path
FROM listed ANTI JOIN ingested USING (product_name)
WHERE aoi_id IS NOT NULL AND cloud_cover <= 90
GROUP BY aoi_id, product_name, tile_id
