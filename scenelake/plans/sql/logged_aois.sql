SELECT
    aoi_id,
    count(*) AS n_rows,
    count(DISTINCT product_name) AS n_products,
    (SELECT count(*) FROM ingestion_log) AS log_rows
FROM ingestion_log
GROUP BY aoi_id
