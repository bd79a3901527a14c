listed AS (
    SELECT
        * REPLACE (
            acquisition_time AT TIME ZONE 'UTC' AS acquisition_time,
            CASE WHEN NOT isnan(cloud_cover) THEN cloud_cover END AS cloud_cover
        ),
        replace(id, '.SAFE', '') AS product_name,
        list_filter(
            string_split(replace(id, '.SAFE', ''), '_'),
            lambda token: length(token) = 6 AND starts_with(token, 'T')
        )[1] AS tile_id
    FROM scene_catalog
)
