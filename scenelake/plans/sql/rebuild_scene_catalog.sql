WITH
-- include: items
SELECT
    collection,
    count(*) AS n_scenes,
    count(*) - count(acquisition_time) AS n_without_time,
    min(acquisition_time) AS first_time,
    max(acquisition_time) AS last_time,
    avg(cloud_cover) AS mean_cloud_cover,
    12 AS n_columns
FROM latest_items
GROUP BY collection
