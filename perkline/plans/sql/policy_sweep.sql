-- Every policy under both rule sets (roster x policy table, brute force).
WITH pc AS (
    SELECT lower(employee_id) AS k, count(*) AS n FROM activities
    WHERE activity_type IS NOT NULL AND activity_type <> '' AND employee_id IS NOT NULL GROUP BY 1
), cc AS (
    SELECT employee_id AS k, count(*) AS n FROM activities
    WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1
), r AS (
    SELECT e.employee_id, CAST(e.gross_salary AS DECIMAL(18,4)) AS sd, CAST(e.gross_salary AS DOUBLE) AS sf,
           regexp_replace(lower(e.commute_mode), '^\s+|\s+$', '', 'g') AS m, e.commute_km AS km,
           coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND e.employee_id IS NOT NULL,
                    false) AS cost_ok,
           coalesce(pc.n, 0) AS pn, coalesce(cc.n, 0) AS cn
    FROM employees e LEFT JOIN pc ON lower(e.employee_id) = pc.k LEFT JOIN cc ON e.employee_id = cc.k
), x AS (
    SELECT p.policy_id, p.policy_name, p.max_total_cost, r.cost_ok,
           r.cn >= p.min_activities AS cost_well,
           CAST(CASE WHEN r.cost_ok THEN r.sd * p.bonus_rate ELSE 0 END
                + CASE WHEN r.cn >= p.min_activities THEN p.daily_cost * p.wellness_days ELSE 0 END
                AS DECIMAL(28,10)) AS total,
           coalesce(contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'marche/running')
                    OR contains(m, 'autres'), false)
           AND coalesce(km <= CASE WHEN contains(m, 'marche/running') THEN p.walk_cap_km
                                   WHEN contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'autres')
                                   THEN p.ride_cap_km END, false) AS pay_ok,
           r.pn >= p.min_activities AS pay_well, r.sf, p.bonus_rate
    FROM r CROSS JOIN benefit_policies p
)
SELECT policy_id, policy_name,
       count(*) FILTER (WHERE cost_ok) AS cost_bonus_eligible,
       count(*) FILTER (WHERE cost_well) AS cost_wellness_eligible,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,10)) AS cost_total,
       count(*) FILTER (WHERE pay_ok) AS payroll_bonus_eligible,
       count(*) FILTER (WHERE pay_well) AS payroll_wellness_eligible,
       CAST(coalesce(sum(CAST(round_even(CASE WHEN pay_ok THEN sf * CAST(bonus_rate AS DOUBLE) ELSE 0.0 END * 100, 0)
                                         / 100 AS DECIMAL(18,2))), 0) AS DECIMAL(38,10)) AS payroll_bonus_total,
       coalesce(sum(total), 0) <= max(max_total_cost) AS within_budget
FROM x GROUP BY policy_id, policy_name
