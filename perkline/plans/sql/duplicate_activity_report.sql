SELECT activity_id, count(*) AS copies,
       count(DISTINCT (employee_id, activity_date, activity_type, duration_min, distance_km, calories_kcal,
                       description, logged_at)) = 1 AS identical,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM activities GROUP BY activity_id HAVING count(*) > 1
