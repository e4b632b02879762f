-- Brute force over thresholds 1..400.
WITH cn AS (
    SELECT employee_id AS k, count(*) AS n FROM activities
    WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1
), r AS (
    SELECT CASE WHEN coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                              AND e.employee_id IS NOT NULL, false)
                THEN CAST(e.gross_salary AS DECIMAL(18,4)) * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END AS bonus,
           coalesce(cn.n, 0) AS n
    FROM employees e LEFT JOIN cn ON e.employee_id = cn.k
), cost AS (
    SELECT t, CAST(coalesce(sum(CAST(bonus + CASE WHEN n >= t THEN 1250 ELSE 0 END AS DECIMAL(28,10))), 0)
                   AS DECIMAL(38,10)) AS c,
           count(*) FILTER (WHERE n >= t) AS eligible
    FROM generate_series(1, 400) g(t) CROSS JOIN r GROUP BY t
), best AS (SELECT min(t) AS t FROM cost WHERE c <= 1500000.00)
SELECT CAST(best.t AS INTEGER) AS best_threshold,
       (SELECT c FROM cost WHERE cost.t = best.t) AS total_cost,
       (SELECT eligible FROM cost WHERE cost.t = best.t) AS eligible_employees
FROM best
