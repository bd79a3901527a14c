WITH sizes AS (
    SELECT 'scene_catalog' AS table_name, count(*) AS n_rows, 13 AS n_columns FROM scene_catalog
    UNION ALL
    SELECT 'ingestion_log', count(*), 12 FROM ingestion_log
)
SELECT phase, table_name, CASE phase WHEN 'confirmed' THEN 0 ELSE n_rows END AS n_rows, n_columns
FROM (SELECT *, unnest(['before', 'unconfirmed', 'confirmed']) AS phase FROM sizes)
