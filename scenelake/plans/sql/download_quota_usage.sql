WITH
-- include: log
, days AS (
    SELECT
        ingestion_completed_at::DATE AS download_date,
        count(*) AS n_downloads,
        sum(coalesce(file_size_bytes, 0))::BIGINT AS bytes_downloaded
    FROM log
    WHERE status = 'success'
    GROUP BY ALL
),
running AS (
    SELECT *, sum(bytes_downloaded) OVER (
        PARTITION BY date_trunc('month', download_date) ORDER BY download_date
    )::BIGINT AS month_to_date_bytes
    FROM days
)
SELECT *, month_to_date_bytes / 1e13 AS quota_share, month_to_date_bytes > 1e13 AS over_quota
FROM running
