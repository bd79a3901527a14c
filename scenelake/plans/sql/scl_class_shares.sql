WITH class_pixels AS (
    SELECT tile_id, product_name, resolution_m, unnest(pixels) AS scl_class
    FROM (SELECT DISTINCT * FROM band_blocks WHERE band = 'SCL')
)
SELECT
    tile_id,
    scl_class,
    sum(resolution_m * resolution_m)::BIGINT AS area_m2,
    area_m2 / sum(area_m2) OVER (PARTITION BY tile_id) AS share,
    count(DISTINCT product_name) AS n_products
FROM class_pixels
GROUP BY tile_id, scl_class
