SELECT a.employee_id, count(*) AS row_count, min(activity_date) AS first_date, max(activity_date) AS last_date,
       coalesce(lower(a.employee_id) IN (SELECT lower(employee_id) FROM employees WHERE employee_id IS NOT NULL),
                false) AS case_match
FROM activities a
WHERE a.employee_id IS NULL OR a.employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
GROUP BY a.employee_id
