WITH
-- include: listed
, located AS (
    SELECT aoi_id, product_name, tile_id, CASE
        WHEN regexp_full_match(properties['proj:epsg'], '[0-9]{5}')
            THEN try_cast(properties['proj:epsg'] AS INTEGER)
    END AS epsg
    FROM listed
    WHERE aoi_id IS NOT NULL
),
targets AS (
    SELECT aoi_id, epsg AS target_epsg
    FROM located
    WHERE epsg IS NOT NULL
    GROUP BY aoi_id, epsg
    QUALIFY row_number() OVER (PARTITION BY aoi_id ORDER BY count(DISTINCT product_name) DESC, epsg) = 1
)
SELECT
    aoi_id,
    count(DISTINCT tile_id) AS n_tiles,
    count(DISTINCT epsg) AS n_systems,
    target_epsg,
    count(DISTINCT product_name) FILTER (epsg != target_epsg) AS n_to_reproject,
    n_tiles > 1 OR n_systems > 1 AS needs_mosaic
FROM located LEFT JOIN targets USING (aoi_id)
GROUP BY aoi_id, target_epsg
