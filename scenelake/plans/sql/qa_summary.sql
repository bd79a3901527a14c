SELECT
    aoi_id,
    status,
    count(*) AS n,
    count(DISTINCT product_name) AS n_products,
    avg(valid_fraction) FILTER (NOT isnan(valid_fraction)) AS mean_valid_fraction,
    min(valid_fraction) FILTER (NOT isnan(valid_fraction)) AS min_valid_fraction,
    max(valid_fraction) FILTER (NOT isnan(valid_fraction)) AS max_valid_fraction
FROM scene_qa
GROUP BY aoi_id, status
