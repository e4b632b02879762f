-- Cost rules at as_of 2025-06-15: exact keys, rows on or after 2024-06-15
-- (no upper bound), exact decimal money.
WITH counts AS (
    SELECT employee_id, count(*) AS n
    FROM activities
    WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL
    GROUP BY 1
), q AS (
    SELECT employee_id, CAST(gross_salary AS DECIMAL(18,4)) AS gross_salary,
           coalesce(commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND employee_id IS NOT NULL, false)
               AS bonus_eligible
    FROM employees
), j AS (
    SELECT q.*, CAST(coalesce(c.n, 0) AS BIGINT) AS activity_count_12m
    FROM q LEFT JOIN counts c ON q.employee_id = c.employee_id
), p AS (
    SELECT *, activity_count_12m >= 15 AS wellness_eligible,
           CAST(CASE WHEN bonus_eligible THEN gross_salary * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END AS DECIMAL(28,10))
               AS bonus_cost
    FROM j
)
SELECT employee_id, gross_salary, bonus_eligible, wellness_eligible, activity_count_12m, bonus_cost,
       CAST(CASE WHEN wellness_eligible THEN 1250 ELSE 0 END AS DECIMAL(28,10)) AS wellness_cost,
       CAST(bonus_cost + CASE WHEN wellness_eligible THEN 1250 ELSE 0 END AS DECIMAL(28,10)) AS total_cost
FROM p
