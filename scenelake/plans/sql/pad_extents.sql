WITH boxes AS (
    SELECT 'aoi' AS kind, aoi_id AS box_id, bbox FROM aois
    UNION ALL
    SELECT DISTINCT 'scene', id, bbox FROM scene_catalog
)
SELECT
    kind,
    box_id,
    bbox[1] - greatest(2 * (bbox[3] - bbox[1]), 0.5) AS west,
    bbox[3] + greatest(2 * (bbox[3] - bbox[1]), 0.5) AS east,
    bbox[2] - greatest(2 * (bbox[4] - bbox[2]), 0.5) AS south,
    bbox[4] + greatest(2 * (bbox[4] - bbox[2]), 0.5) AS north
FROM boxes
WHERE len(bbox) = 4 AND len(list_filter(bbox, lambda side: isfinite(side))) = 4
