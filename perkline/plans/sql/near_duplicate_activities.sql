-- Brute-force self-join over deduplicated records.
WITH d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY logged_at) AS rn FROM activities)
    WHERE rn = 1 AND employee_id IS NOT NULL AND activity_date IS NOT NULL
)
SELECT a.employee_id, a.activity_date, a.activity_id AS first_id, b.activity_id AS second_id,
       CAST((epoch_us(b.logged_at) - epoch_us(a.logged_at)) // 1000000 AS BIGINT) AS seconds_apart
FROM d a JOIN d b
  ON a.employee_id = b.employee_id AND a.activity_date = b.activity_date
 AND a.activity_type IS NOT DISTINCT FROM b.activity_type AND a.duration_min IS NOT DISTINCT FROM b.duration_min
 AND a.distance_km IS NOT DISTINCT FROM b.distance_km AND a.calories_kcal IS NOT DISTINCT FROM b.calories_kcal
 AND a.activity_id <> b.activity_id
WHERE (a.logged_at < b.logged_at OR (a.logged_at = b.logged_at AND a.activity_id < b.activity_id))
  AND epoch_us(b.logged_at) - epoch_us(a.logged_at) <= 900000000
