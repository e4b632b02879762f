-- Cost rules under policy 3 of the policy table.
WITH pol AS (SELECT * FROM benefit_policies WHERE policy_id = 3),
counts AS (
    SELECT employee_id, count(*) AS n FROM activities
    WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1
), q AS (
    SELECT employee_id, CAST(gross_salary AS DECIMAL(18,4)) AS gross_salary,
           coalesce(commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND employee_id IS NOT NULL, false)
               AS bonus_eligible
    FROM employees
), j AS (
    SELECT pol.policy_id, q.*, CAST(coalesce(c.n, 0) AS BIGINT) AS activity_count_12m,
           pol.bonus_rate, pol.min_activities, pol.daily_cost * pol.wellness_days AS per_person
    FROM q CROSS JOIN pol LEFT JOIN counts c ON q.employee_id = c.employee_id
), p AS (
    SELECT *, activity_count_12m >= min_activities AS wellness_eligible,
           CAST(CASE WHEN bonus_eligible THEN gross_salary * bonus_rate ELSE 0 END AS DECIMAL(28,10)) AS bonus_cost
    FROM j
)
SELECT policy_id, employee_id, gross_salary, bonus_eligible, wellness_eligible, activity_count_12m, bonus_cost,
       CAST(CASE WHEN wellness_eligible THEN per_person ELSE 0 END AS DECIMAL(28,10)) AS wellness_cost,
       CAST(bonus_cost + CASE WHEN wellness_eligible THEN per_person ELSE 0 END AS DECIMAL(28,10)) AS total_cost
FROM p
