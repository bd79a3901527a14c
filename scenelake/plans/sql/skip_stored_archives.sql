WITH
-- include: listed
,
-- include: ingested
,
-- include: hits
, planned AS (
    SELECT
        product_name,
        '/lake/bronze/' || tile_id || strftime(min(acquisition_time), '/%Y_%m_%d/')
            || product_name || '/' || product_name || '.zip' AS zip_path
    FROM listed ANTI JOIN ingested USING (product_name)
    WHERE cloud_cover <= 90
    GROUP BY product_name, tile_id
)
SELECT
    product_name,
    zip_path,
    CASE WHEN file_path IS NULL THEN 'download' ELSE 'skip' END AS action,
    size_bytes AS stored_bytes,
    size_bytes = content_length AS size_matches
FROM planned
LEFT JOIN stored_files ON file_path = zip_path
LEFT JOIN hits ON name = product_name || '.SAFE' AND place = 1
WHERE zip_path IS NOT NULL
