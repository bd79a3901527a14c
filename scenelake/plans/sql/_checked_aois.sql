checked_aois AS (
    SELECT *, CASE
        WHEN bbox IS NULL OR len(bbox) != 4
            OR len(list_filter(bbox, lambda side: NOT isnan(side))) != 4 THEN 'no_bbox'
        WHEN abs(bbox[1]) > 180 OR abs(bbox[3]) > 180
            OR abs(bbox[2]) > 90 OR abs(bbox[4]) > 90 THEN 'out_of_range'
        WHEN bbox[1] >= bbox[3] OR bbox[2] >= bbox[4] THEN 'empty_bbox'
        WHEN start_date IS NULL OR end_date IS NULL THEN 'no_dates'
        WHEN start_date > end_date THEN 'reversed_dates'
    END AS problem
    FROM aois
)
