WITH
-- include: log
, failures AS (
    SELECT *, CASE
        WHEN error_message LIKE 'Product not found%' THEN 'not_found'
        WHEN error_message LIKE 'Unable to extract%' THEN 'no_tile'
        WHEN error_message LIKE 'Size mismatch%' THEN 'size'
        WHEN error_message LIKE 'Checksum mismatch%' THEN 'checksum'
        WHEN error_message LIKE 'OData query%' THEN 'lookup'
        WHEN error_message LIKE 'Download%' THEN 'download'
        WHEN error_message LIKE 'unexpected:%' THEN 'unexpected'
        ELSE 'other'
    END AS cause
    FROM log
    WHERE status != 'success'
),
timed AS (
    SELECT *, max(ingestion_completed_at) OVER (PARTITION BY status, cause, product_name) AS failed_at
    FROM failures
)
SELECT
    status,
    cause,
    count(*) AS n_failures,
    count(DISTINCT product_name) AS n_products,
    count(DISTINCT product_name) FILTER (EXISTS (
        SELECT 1 FROM log
        WHERE log.status = 'success'
            AND log.product_name = timed.product_name
            AND log.ingestion_completed_at > timed.failed_at
    )) AS n_recovered
FROM timed
GROUP BY status, cause
