WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2024-06-15', DATE '2025-06-15',
                                                                     INTERVAL 1 MONTH) g(d)),
k AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL),
c AS (SELECT r.run_date, a.employee_id, count(*) AS n FROM runs r JOIN activities a
        ON a.activity_date BETWEEN CAST(r.run_date - INTERVAL 12 MONTH AS DATE) AND r.run_date
      GROUP BY 1, 2)
SELECT r.run_date, k.employee_id, coalesce(c.n, 0) AS activity_count_12m, coalesce(c.n, 0) >= 15 AS wellness_eligible
FROM runs r CROSS JOIN k LEFT JOIN c ON c.run_date = r.run_date AND c.employee_id = k.employee_id
