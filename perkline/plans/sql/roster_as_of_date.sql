WITH ev AS (SELECT DISTINCT * FROM roster_changes WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                                                     ORDER BY changed_at DESC, change_id DESC) AS rk FROM ev)
         WHERE rk = 1)
SELECT employee_id, gross_salary, home_address, commute_mode, commute_km FROM employees
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM last)
UNION ALL
SELECT employee_id, gross_salary, home_address, commute_mode, commute_km FROM last WHERE op <> 'delete'
