WITH
-- include: log
SELECT
    product_name,
    count(*) AS n_downloads,
    min(ingestion_completed_at) AS first_ingested_at,
    max(ingestion_completed_at) AS last_ingested_at,
    (sum(coalesce(file_size_bytes, 0)) - max(coalesce(file_size_bytes, 0)))::BIGINT AS wasted_bytes
FROM log
WHERE status = 'success'
GROUP BY product_name
