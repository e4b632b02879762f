WITH d AS (SELECT DISTINCT activity_id, employee_id, activity_date, logged_at FROM activities
           WHERE employee_id IS NOT NULL AND activity_date >= DATE '2024-06-15'),
o AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY logged_at, activity_id) AS pos FROM d)
SELECT employee_id, count(*) AS activities, max(logged_at) FILTER (WHERE pos = 15) AS reached_at
FROM o GROUP BY 1
