WITH q AS (SELECT employee_id, CAST(gross_salary AS DECIMAL(18,4)) AS s, commute_mode FROM employees),
cost AS (
    SELECT CAST(CASE WHEN coalesce(q.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                                   AND q.employee_id IS NOT NULL, false)
                     THEN s * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END
                + CASE WHEN coalesce(n.n, 0) >= 15 THEN 1250 ELSE 0 END AS DECIMAL(28,10)) AS total_cost
    FROM q LEFT JOIN (SELECT employee_id AS k, count(*) AS n FROM activities
                      WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1) n
      ON q.employee_id = n.k
), checks AS (
    SELECT 'employee_id_not_null' AS check_name, 'qualified_employees' AS model,
           (SELECT count(*) FROM q WHERE employee_id IS NULL) AS failures
    UNION ALL
    SELECT 'employee_id_unique', 'qualified_employees',
           (SELECT count(*) FROM (SELECT employee_id FROM q WHERE employee_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'gross_salary_not_null', 'qualified_employees', (SELECT count(*) FROM q WHERE s IS NULL)
    UNION ALL
    SELECT 'gross_salary_positive', 'qualified_employees', (SELECT count(*) FROM q WHERE s <= 0)
    UNION ALL
    SELECT 'total_cost_budget', 'benefit_costs',
           (SELECT CASE WHEN coalesce(sum(total_cost), 0) > 1500000.00 THEN 1 ELSE 0 END FROM cost)
)
SELECT check_name, model, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
