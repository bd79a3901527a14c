log AS (
    SELECT DISTINCT * REPLACE (
        ingestion_started_at AT TIME ZONE 'UTC' AS ingestion_started_at,
        ingestion_completed_at AT TIME ZONE 'UTC' AS ingestion_completed_at
    )
    FROM ingestion_log
)
