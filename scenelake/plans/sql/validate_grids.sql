WITH entries AS (
    SELECT * FROM (SELECT product_name, unnest(grids, recursive := true) FROM scene_headers)
    WHERE band IN ('B04', 'B08', 'B11', 'B12', 'SCL')
),
judged AS (
    SELECT
        product_name,
        CASE
            WHEN count(band) < 5 THEN 'missing_band'
            WHEN bool_or(coalesce(
                isnan(origin_x + origin_y + pixel_size + resolution_m + epsg + width + height), true
            )) THEN 'incomplete'
            WHEN count(DISTINCT epsg) > 1 THEN 'crs'
            WHEN count(DISTINCT (origin_x, origin_y)) > 1 THEN 'origin'
            WHEN bool_or(pixel_size != resolution_m) THEN 'pixel_size'
            WHEN count(DISTINCT (width * resolution_m, height * resolution_m)) > 1 THEN 'extent'
        END AS problem,
        min(epsg) AS shared_epsg,
        min(width * resolution_m) AS shared_width,
        min(height * resolution_m) AS shared_height
    FROM scene_headers LEFT JOIN entries USING (product_name)
    GROUP BY product_name
)
SELECT
    product_name,
    CASE WHEN problem IS NULL THEN 'ok' ELSE 'failed_permanent' END AS status,
    problem,
    CASE WHEN problem IS NULL THEN shared_epsg END AS epsg,
    CASE WHEN problem IS NULL THEN shared_width END AS width_m,
    CASE WHEN problem IS NULL THEN shared_height END AS height_m
FROM judged
