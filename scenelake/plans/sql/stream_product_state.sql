WITH
-- include: log
, outcomes AS (SELECT DISTINCT product_name, ingestion_completed_at, status FROM log)
SELECT
    product_name,
    CASE WHEN bool_or(status = 'success') THEN 'success'
        ELSE first(status ORDER BY ingestion_completed_at DESC, status) END AS current_status,
    count(*) AS n_outcomes,
    count(*) FILTER (status != 'success') AS n_failures,
    max(ingestion_completed_at) AS last_completed_at,
    min(ingestion_completed_at) FILTER (status = 'success') AS first_success_at
FROM outcomes
GROUP BY product_name
