-- Brute force over the 2,001 candidate rates.
WITH cn AS (
    SELECT employee_id AS k, count(*) AS n FROM activities
    WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1
), r AS (
    SELECT CAST(e.gross_salary AS DECIMAL(18,4)) AS sd,
           coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND e.employee_id IS NOT NULL,
                    false) AS ok,
           coalesce(cn.n, 0) >= 15 AS well
    FROM employees e LEFT JOIN cn ON e.employee_id = cn.k
), grid AS (
    SELECT k, CAST(CAST(k AS DECIMAL(12,0)) * CAST(0.0001 AS DECIMAL(9,6)) AS DECIMAL(9,6)) AS rate
    FROM generate_series(0, 2000) g(k)
), cost AS (
    SELECT k, rate,
           CAST(coalesce(sum(CAST(CASE WHEN ok THEN sd * rate ELSE 0 END + CASE WHEN well THEN 1250 ELSE 0 END
                                  AS DECIMAL(28,10))), 0) AS DECIMAL(38,10)) AS c
    FROM grid CROSS JOIN r GROUP BY k, rate
), best AS (SELECT max(k) AS k FROM cost WHERE c <= 1500000.00)
SELECT (SELECT rate FROM cost WHERE cost.k = best.k) AS best_rate,
       (SELECT c FROM cost WHERE cost.k = best.k) AS total_cost,
       (SELECT c FROM cost WHERE cost.k = best.k + 1) AS next_cost
FROM best
