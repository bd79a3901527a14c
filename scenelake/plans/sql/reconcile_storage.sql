WITH expected AS (
    SELECT storage_path || '/' || product_name || '.zip' AS zip_path, status, file_size_bytes
    FROM ingestion_log
    WHERE status = 'success' AND storage_path IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zip_path ORDER BY ingestion_completed_at DESC, file_size_bytes DESC NULLS LAST
    ) = 1
),
present AS (
    SELECT file_path AS zip_path, size_bytes FROM stored_files WHERE ends_with(file_path, '.zip')
)
SELECT
    zip_path,
    CASE
        WHEN status IS NULL THEN 'unlogged'
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN size_bytes != file_size_bytes THEN 'wrong_size'
        WHEN regexp_replace(zip_path, '[^/]*$', 'metadata.json')
            NOT IN (SELECT file_path FROM stored_files) THEN 'no_sidecar'
        ELSE 'ok'
    END AS finding,
    file_size_bytes AS logged_bytes,
    size_bytes AS stored_bytes
FROM expected FULL JOIN present USING (zip_path)
