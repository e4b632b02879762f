-- Rows behind each failed assertion, in the shape of one table.
WITH q AS (SELECT employee_id, CAST(gross_salary AS DECIMAL(18,4)) AS s, home_address, commute_mode FROM employees),
counts AS (SELECT employee_id, count(*) AS n FROM activities
           WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1),
spent AS (
    SELECT sum(CAST(CASE WHEN q.employee_id IS NOT NULL AND commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                         THEN s * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END
                    + CASE WHEN coalesce(n, 0) >= 15 THEN 1250 ELSE 0 END AS DECIMAL(28,10))) AS total
    FROM q LEFT JOIN counts c ON q.employee_id = c.employee_id
)
SELECT 'employee_id_not_null' AS check_name, employee_id, s AS gross_salary, home_address, commute_mode,
       CAST(NULL AS BIGINT) AS occurrences, CAST(NULL AS DECIMAL(38,10)) AS total_cost FROM q WHERE employee_id IS NULL
UNION ALL
SELECT 'gross_salary_not_null', employee_id, s, home_address, commute_mode, NULL, NULL FROM q WHERE s IS NULL
UNION ALL
SELECT 'gross_salary_positive', employee_id, s, home_address, commute_mode, NULL, NULL FROM q WHERE s <= 0
UNION ALL
SELECT 'employee_id_unique', employee_id, NULL, NULL, NULL, count(*), NULL FROM q
WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'total_cost_budget', NULL, NULL, NULL, NULL, NULL, total FROM spent WHERE total > 1500000
