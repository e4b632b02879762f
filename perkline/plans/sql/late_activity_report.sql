WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2024-07-15', DATE '2025-06-15',
                                                                     INTERVAL 1 MONTH) g(d)),
d AS (SELECT DISTINCT activity_id, employee_id, activity_date, logged_at FROM activities
      WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL),
m AS (SELECT r.run_date, d.employee_id,
             date_diff('day', d.activity_date,
                       CAST(DATE '1970-01-01' + CAST(epoch_us(d.logged_at) // 86400000000 AS INTEGER) AS DATE)) AS delay
      FROM runs r JOIN d
        ON d.activity_date BETWEEN CAST(r.run_date - INTERVAL 12 MONTH AS DATE) AND r.run_date
       AND epoch_us(d.logged_at) >= (epoch(r.run_date) + 9 * 3600) * 1000000),
o AS (SELECT run_date, delay, row_number() OVER (PARTITION BY run_date ORDER BY delay) AS pos,
             count(*) OVER (PARTITION BY run_date) AS n FROM m)
SELECT r.run_date, coalesce((SELECT count(*) FROM m WHERE m.run_date = r.run_date), 0) AS missed_rows,
       coalesce((SELECT count(DISTINCT employee_id) FROM m WHERE m.run_date = r.run_date), 0) AS employees_affected,
       CAST((SELECT delay FROM o WHERE o.run_date = r.run_date AND pos = ceil(n / 2.0)) AS INTEGER)
           AS median_delay_days
FROM runs r
