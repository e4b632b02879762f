WITH c AS (
    SELECT employee_id,
           CAST(CASE WHEN coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                                   AND e.employee_id IS NOT NULL, false)
                     THEN CAST(gross_salary AS DECIMAL(18,4)) * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END
                + CASE WHEN coalesce(n.n, 0) >= 15 THEN 1250 ELSE 0 END AS DECIMAL(28,10)) AS total_cost
    FROM employees e
    LEFT JOIN (SELECT employee_id AS k, count(*) AS n FROM activities
               WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1) n
      ON e.employee_id = n.k
)
SELECT CAST(coalesce(sum(total_cost), 0) AS DECIMAL(38,10)) AS total_cost,
       CAST(1500000.00 AS DECIMAL(18,2)) AS budget,
       CAST(1500000.00 - coalesce(sum(total_cost), 0) AS DECIMAL(38,10)) AS headroom,
       coalesce(sum(total_cost), 0) <= 1500000.00 AS within_budget,
       count(total_cost) AS priced_rows,
       count(*) - count(total_cost) AS unpriced_rows
FROM c
