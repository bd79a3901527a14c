WITH
-- include: log
SELECT
    aoi_id,
    ingestion_completed_at::DATE::TIMESTAMP AS window_start,
    count(*) FILTER (status = 'success') AS n_success,
    count(*) FILTER (status = 'failed_retryable') AS n_retryable,
    count(*) FILTER (status = 'failed_permanent') AS n_permanent,
    coalesce(sum(file_size_bytes) FILTER (status = 'success'), 0)::BIGINT AS bytes_downloaded,
    max(epoch_us(ingestion_completed_at) - epoch_us(ingestion_started_at)) / 1e6 AS max_seconds
FROM log
GROUP BY ALL
