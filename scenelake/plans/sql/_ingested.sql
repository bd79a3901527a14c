ingested AS (
    SELECT DISTINCT product_name FROM ingestion_log WHERE status = 'success'
)
