-- The log as stored, without key and description where the key's last HR event is a delete.
WITH last AS (
    SELECT regexp_replace(lower(employee_id), '^\s+|\s+$', '', 'g') AS k,
           arg_max(op, (changed_at, change_id)) AS op
    FROM roster_changes GROUP BY 1
), departed AS (SELECT k FROM last WHERE op = 'delete')
SELECT activity_id,
       CASE WHEN k IS NULL THEN employee_id END AS employee_id,
       activity_date, activity_type, duration_min, distance_km, calories_kcal,
       CASE WHEN k IS NULL THEN description END AS description,
       logged_at
FROM activities LEFT JOIN departed ON regexp_replace(lower(employee_id), '^\s+|\s+$', '', 'g') = k
