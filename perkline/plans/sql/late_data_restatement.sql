WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2024-07-15', DATE '2025-06-15',
                                                                     INTERVAL 1 MONTH) g(d)),
d AS (SELECT DISTINCT activity_id, employee_id, activity_date, logged_at FROM activities
      WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL),
c AS (SELECT r.run_date, d.employee_id,
             count(*) FILTER (WHERE epoch_us(d.logged_at) < (epoch(r.run_date) + 9 * 3600) * 1000000) AS count_at_run,
             count(*) AS count_now
      FROM runs r JOIN d ON d.activity_date BETWEEN CAST(r.run_date - INTERVAL 12 MONTH AS DATE) AND r.run_date
      GROUP BY 1, 2)
SELECT run_date, employee_id, count_at_run, count_now, count_at_run >= 15 AS eligible_at_run,
       count_now >= 15 AS eligible_now
FROM c
WHERE (count_at_run >= 15) <> (count_now >= 15)
  AND employee_id IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
