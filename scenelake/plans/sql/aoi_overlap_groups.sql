WITH RECURSIVE
-- include: checked_aois
, usable AS (SELECT aoi_id, bbox FROM checked_aois WHERE problem IS NULL),
links AS (
    SELECT a.aoi_id AS here, b.aoi_id AS there
    FROM usable a
    JOIN usable b ON a.bbox[1] <= b.bbox[3] AND b.bbox[1] <= a.bbox[3]
        AND a.bbox[2] <= b.bbox[4] AND b.bbox[2] <= a.bbox[4]
),
reached AS (
    SELECT here, there FROM links
    UNION
    SELECT reached.here, links.there FROM reached JOIN links ON reached.there = links.here
)
SELECT
    here AS aoi_id,
    min(there) AS group_id,
    count(*) AS group_size,
    min(bbox[1]) AS west,
    min(bbox[2]) AS south,
    max(bbox[3]) AS east,
    max(bbox[4]) AS north
FROM reached JOIN usable ON usable.aoi_id = there
GROUP BY here
