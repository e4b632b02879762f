WITH pc AS (
    SELECT lower(employee_id) AS k, count(*) AS n FROM activities
    WHERE activity_type IS NOT NULL AND activity_type <> '' AND employee_id IS NOT NULL GROUP BY 1
), cc AS (
    SELECT employee_id AS k, count(*) AS n FROM activities
    WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1
), r AS (
    SELECT e.employee_id, e.commute_mode, CAST(e.gross_salary AS DECIMAL(18,4)) AS sd,
           CAST(e.gross_salary AS DOUBLE) AS sf,
           regexp_replace(lower(e.commute_mode), '^\s+|\s+$', '', 'g') AS m, e.commute_km AS km,
           coalesce(pc.n, 0) AS payroll_count, coalesce(cc.n, 0) AS cost_count
    FROM employees e LEFT JOIN pc ON lower(e.employee_id) = pc.k LEFT JOIN cc ON e.employee_id = cc.k
), f AS (
    SELECT *,
           coalesce(contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'marche/running')
                    OR contains(m, 'autres'), false)
           AND coalesce(km <= CASE WHEN contains(m, 'marche/running') THEN 15.0
                                   WHEN contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'autres')
                                   THEN 25.0 END, false) AS payroll_bonus_eligible,
           coalesce(commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND employee_id IS NOT NULL, false)
               AS cost_bonus_eligible,
           payroll_count >= 15 AS payroll_wellness_eligible,
           cost_count >= 15 AS cost_wellness_eligible
    FROM r
), b AS (
    SELECT *,
           round_even(CASE WHEN payroll_bonus_eligible THEN sf * 0.05 ELSE 0.0 END * 100, 0) / 100 AS payroll_bonus,
           CAST(CASE WHEN cost_bonus_eligible THEN sd * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END AS DECIMAL(28,10))
               AS cost_bonus,
           CAST(CASE WHEN cost_wellness_eligible THEN 1250 ELSE 0 END AS DECIMAL(28,10)) AS cost_wellness
    FROM f
)
SELECT employee_id, payroll_bonus_eligible, cost_bonus_eligible, payroll_wellness_eligible, cost_wellness_eligible,
       CAST(payroll_count AS BIGINT) AS payroll_count, CAST(cost_count AS BIGINT) AS cost_count,
       payroll_bonus, cost_bonus
FROM b
WHERE employee_id IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
  AND (payroll_bonus_eligible <> cost_bonus_eligible OR payroll_wellness_eligible <> cost_wellness_eligible)
