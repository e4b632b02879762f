-- One row per activity id: earliest logged_at, then the smallest row.
SELECT activity_id, employee_id, activity_date, activity_type, duration_min, distance_km, calories_kcal,
       description, logged_at
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id
                                   ORDER BY logged_at, employee_id, activity_date, activity_type, duration_min,
                                            distance_km, calories_kcal, description) AS rn
      FROM activities)
WHERE rn = 1
