WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2024-07-15', DATE '2025-07-15',
                                                                     INTERVAL 1 MONTH) g(d)),
counts AS (
    SELECT r.run_date, lower(a.employee_id) AS k, count(*) AS n
    FROM runs r JOIN activities a ON epoch_us(a.logged_at) < (epoch(r.run_date) + 9 * 3600) * 1000000
    WHERE a.activity_type IS NOT NULL AND a.activity_type <> '' AND a.employee_id IS NOT NULL
    GROUP BY 1, 2
), e AS (
    SELECT lower(employee_id) AS employee_id, CAST(gross_salary AS DOUBLE) AS s,
           regexp_replace(lower(commute_mode), '^\s+|\s+$', '', 'g') AS m, commute_km AS km
    FROM employees
), f AS (
    SELECT r.run_date, e.employee_id, s, coalesce(c.n, 0) AS n,
           coalesce(contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'marche/running')
                    OR contains(m, 'autres'), false)
           AND coalesce(km <= CASE WHEN contains(m, 'marche/running') THEN 15.0
                                   WHEN contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'autres')
                                   THEN 25.0 END, false) AS ok
    FROM runs r CROSS JOIN e LEFT JOIN counts c ON c.run_date = r.run_date AND c.k = e.employee_id
)
SELECT run_date, employee_id, round_even(s * 100, 0) / 100 AS gross_salary, CAST(n AS BIGINT) AS activity_count,
       n >= 15 AS wellness_eligible, ok AS bonus_eligible,
       round_even(CASE WHEN ok THEN s * 0.05 ELSE 0.0 END * 100, 0) / 100 AS bonus_amount,
       round_even((s + CASE WHEN ok THEN s * 0.05 ELSE 0.0 END) * 100, 0) / 100 AS new_salary
FROM f
