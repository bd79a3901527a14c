WITH
-- include: log
, pauses AS (
    SELECT *, epoch_us(ingestion_started_at) - epoch_us(lag(ingestion_started_at) OVER (
        PARTITION BY run_id, aoi_id ORDER BY ingestion_started_at
    )) AS pause_us
    FROM log
),
sittings AS (
    SELECT *, count(*) FILTER (pause_us > 6 * 3600e6) OVER (
        PARTITION BY run_id, aoi_id ORDER BY ingestion_started_at
    ) AS sitting
    FROM pauses
)
SELECT
    run_id,
    aoi_id,
    min(ingestion_started_at) AS started_at,
    max(ingestion_completed_at) AS ended_at,
    count(*) AS n_scenes,
    count(*) FILTER (status != 'success') AS n_failed,
    coalesce(sum(file_size_bytes) FILTER (status = 'success'), 0)::BIGINT AS bytes_downloaded,
    first(product_name ORDER BY ingestion_started_at, product_name) FILTER (status != 'success')
        AS first_failure
FROM sittings
GROUP BY run_id, aoi_id, sitting
