WITH
-- include: checked_aois
,
-- include: listed
, calendar AS (
    SELECT aoi_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM checked_aois
    WHERE problem IS NULL
),
observed AS (
    SELECT DISTINCT aoi_id, acquisition_time::DATE AS day, true AS seen FROM listed WHERE cloud_cover <= 90
),
days AS (
    SELECT *, count(seen) OVER (PARTITION BY aoi_id ORDER BY day) AS spell
    FROM calendar LEFT JOIN observed USING (aoi_id, day)
),
longest_gaps AS (
    SELECT aoi_id, count(*) AS length, min(day) AS gap_start
    FROM days
    WHERE seen IS NULL
    GROUP BY aoi_id, spell
    QUALIFY row_number() OVER (PARTITION BY aoi_id ORDER BY count(*) DESC, min(day)) = 1
)
SELECT
    aoi_id,
    count(seen) AS n_observed,
    CASE WHEN count(seen) > 1
        THEN (max(day) FILTER (seen) - min(day) FILTER (seen)) / (count(seen) - 1)
    END AS mean_revisit_days,
    coalesce(length, 0)::INTEGER AS longest_gap_days,
    gap_start
FROM days LEFT JOIN longest_gaps USING (aoi_id)
GROUP BY aoi_id, length, gap_start
