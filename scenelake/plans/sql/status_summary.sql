SELECT aoi_id, status, count(*) AS n
FROM ingestion_log
GROUP BY aoi_id, status
ORDER BY aoi_id NULLS FIRST, status
