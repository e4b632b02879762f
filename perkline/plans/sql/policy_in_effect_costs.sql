-- Each monthly run priced under the policy in force on its date.
WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2024-07-15', DATE '2025-06-15',
                                                                     INTERVAL 1 MONTH) g(d)),
pol AS (
    SELECT * FROM (
        SELECT r.run_date, p.*, row_number() OVER (PARTITION BY r.run_date
                                                   ORDER BY p.effective_from DESC, p.policy_id) AS rk
        FROM runs r LEFT JOIN benefit_policies p ON p.effective_from <= r.run_date)
    WHERE rk = 1
),
c AS (SELECT r.run_date, a.employee_id, count(*) AS n FROM runs r JOIN activities a
        ON a.activity_date BETWEEN CAST(r.run_date - INTERVAL 12 MONTH AS DATE) AND r.run_date
      WHERE a.employee_id IS NOT NULL GROUP BY 1, 2),
x AS (
    SELECT pol.run_date, pol.policy_id, pol.policy_name, pol.max_total_cost,
           coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND e.employee_id IS NOT NULL,
                    false) AS ok,
           coalesce(c.n, 0) >= pol.min_activities AS well,
           CAST(CAST(CASE WHEN coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                                        AND e.employee_id IS NOT NULL, false)
                          THEN CAST(e.gross_salary AS DECIMAL(18,4)) * pol.bonus_rate ELSE 0 END AS DECIMAL(28,10))
                + CAST(CASE WHEN coalesce(c.n, 0) >= pol.min_activities THEN pol.daily_cost * pol.wellness_days
                            ELSE 0 END AS DECIMAL(28,10)) AS DECIMAL(28,10)) AS total
    FROM pol CROSS JOIN employees e LEFT JOIN c ON c.run_date = pol.run_date AND c.employee_id = e.employee_id
)
SELECT run_date, policy_id, policy_name, count(*) AS employees, count(*) FILTER (WHERE ok) AS bonus_eligible,
       CASE WHEN policy_id IS NOT NULL THEN count(*) FILTER (WHERE well) END AS wellness_eligible,
       CASE WHEN policy_id IS NOT NULL THEN CAST(coalesce(sum(total), 0) AS DECIMAL(38,10)) END AS total_cost, max_total_cost AS budget,
       coalesce(sum(total), 0) <= max_total_cost AS within_budget
FROM x GROUP BY run_date, policy_id, policy_name, max_total_cost
