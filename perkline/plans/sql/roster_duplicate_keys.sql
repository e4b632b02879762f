WITH r AS (SELECT employee_id, count(*) AS n FROM employees WHERE employee_id IS NOT NULL
           GROUP BY employee_id, gross_salary, home_address, commute_mode, commute_km)
SELECT employee_id, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM r GROUP BY employee_id HAVING sum(n) > 1
