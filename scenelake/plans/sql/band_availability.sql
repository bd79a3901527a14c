WITH
-- include: listed
, dated AS (
    SELECT aoi_id, date_trunc('quarter', acquisition_time)::DATE AS quarter_start, product_name, assets
    FROM listed
    WHERE aoi_id IS NOT NULL AND acquisition_time IS NOT NULL
),
totals AS (
    SELECT aoi_id, quarter_start, count(DISTINCT product_name) AS n_scenes FROM dated GROUP BY ALL
),
offers AS (
    SELECT aoi_id, quarter_start, asset_key, count(DISTINCT product_name) AS n_offering
    FROM (SELECT *, unnest(map_keys(assets)) AS asset_key FROM dated)
    GROUP BY ALL
)
SELECT aoi_id, quarter_start, asset_key, n_scenes, n_offering, n_offering / n_scenes AS share
FROM offers JOIN totals USING (aoi_id, quarter_start)
