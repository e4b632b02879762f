WITH k AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL),
c AS (
    SELECT a.activity_id, a.employee_id, a.activity_date, a.logged_at, list_filter([
        CASE WHEN a.employee_id IS NULL THEN 'key_null' END,
        CASE WHEN a.employee_id IS NOT NULL AND a.employee_id NOT IN (SELECT employee_id FROM k) THEN 'key_unknown' END,
        CASE WHEN a.activity_date IS NULL THEN 'date_null' END,
        CASE WHEN a.activity_date < DATE '2023-01-01'
                  OR a.activity_date > DATE '1970-01-01' + CAST(epoch_us(a.logged_at) // 86400000000 AS INTEGER)
             THEN 'date_implausible' END,
        CASE WHEN a.activity_type IS NULL OR regexp_replace(a.activity_type, '^\s+|\s+$', '', 'g') = ''
             THEN 'type_missing' END,
        CASE WHEN a.duration_min IS NULL OR a.duration_min <= 0 OR a.duration_min > 720 THEN 'duration_invalid' END,
        CASE WHEN a.distance_km < 0 THEN 'distance_negative' END,
        CASE WHEN a.calories_kcal < 0 OR a.calories_kcal > 5000 THEN 'calories_invalid' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM activities a
)
SELECT * FROM c WHERE len(reasons) > 0
