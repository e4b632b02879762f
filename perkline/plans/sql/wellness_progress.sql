WITH k AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL),
c AS (SELECT employee_id, count(*) AS n, max(activity_date) AS last_activity_date FROM activities
      WHERE activity_date BETWEEN DATE '2024-06-15' AND DATE '2025-06-15' GROUP BY 1)
SELECT k.employee_id, coalesce(c.n, 0) AS activities_12m, greatest(0, 15 - coalesce(c.n, 0)) AS remaining,
       coalesce(c.n, 0) >= 15 AS eligible, c.last_activity_date
FROM k LEFT JOIN c ON k.employee_id = c.employee_id
