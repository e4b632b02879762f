WITH d AS (SELECT DISTINCT * FROM activities), m AS (
    SELECT activity_id, employee_id, activity_type, duration_min,
           CASE WHEN duration_min > 0 THEN distance_km * 60.0 / duration_min END AS speed_kmh,
           CASE WHEN duration_min > 0 THEN CAST(calories_kcal AS DOUBLE) / duration_min END AS kcal_per_min
    FROM d
), r AS (
    SELECT *, list_filter([CASE WHEN speed_kmh > 60 THEN 'too_fast' END,
                           CASE WHEN kcal_per_min > 20 THEN 'too_hot' END,
                           CASE WHEN duration_min > 720 THEN 'too_long' END], lambda x: x IS NOT NULL) AS rules
    FROM m
)
SELECT activity_id, employee_id, activity_type, speed_kmh, kcal_per_min, rules FROM r WHERE len(rules) > 0
