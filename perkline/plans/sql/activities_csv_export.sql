SELECT activity_id, employee_id, activity_date, activity_type, duration_min, distance_km, calories_kcal,
       description, logged_at
FROM activities
