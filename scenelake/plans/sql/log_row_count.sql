SELECT count(*) AS log_rows FROM ingestion_log
