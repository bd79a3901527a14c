WITH
-- include: checked_aois
SELECT
    aoi_id,
    problem IS NULL AS usable,
    problem,
    CASE WHEN problem IS NULL THEN end_date - start_date + 1 END::INTEGER AS n_days
FROM checked_aois
