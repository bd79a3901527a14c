WITH
-- include: listed
SELECT
    aoi_id,
    tile_id,
    acquisition_time::DATE AS acquisition_date,
    id,
    cloud_cover,
    count(DISTINCT product_name) OVER same_ground AS n_candidates
FROM listed
WHERE aoi_id IS NOT NULL AND tile_id IS NOT NULL AND acquisition_time IS NOT NULL
WINDOW same_ground AS (PARTITION BY aoi_id, tile_id, acquisition_time::DATE)
QUALIFY row_number() OVER (same_ground ORDER BY cloud_cover NULLS LAST, acquisition_time DESC, id) = 1
