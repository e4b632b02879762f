WITH c0 AS (
    SELECT lower(employee_id) AS k, count(*) AS n FROM activities
    WHERE activity_type IS NOT NULL AND activity_type <> '' AND employee_id IS NOT NULL
      AND logged_at < TIMESTAMPTZ '2025-05-15 09:00:00+00' GROUP BY 1
), c1 AS (
    SELECT lower(employee_id) AS k, count(*) AS n FROM activities
    WHERE activity_type IS NOT NULL AND activity_type <> '' AND employee_id IS NOT NULL
      AND logged_at < TIMESTAMPTZ '2025-06-15 09:00:00+00' GROUP BY 1
), e AS (
    SELECT lower(employee_id) AS employee_id, CAST(gross_salary AS DOUBLE) AS s,
           regexp_replace(lower(commute_mode), '^\s+|\s+$', '', 'g') AS m, commute_km AS km
    FROM employees
), f AS (
    SELECT e.employee_id, s, coalesce(c1.n, 0) AS n, coalesce(c0.n, 0) AS n0,
           coalesce(contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'marche/running')
                    OR contains(m, 'autres'), false)
           AND coalesce(km <= CASE WHEN contains(m, 'marche/running') THEN 15.0
                                   WHEN contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'autres')
                                   THEN 25.0 END, false) AS ok
    FROM e LEFT JOIN c1 ON c1.k = e.employee_id LEFT JOIN c0 ON c0.k = e.employee_id
)
SELECT employee_id, round_even(s * 100, 0) / 100 AS gross_salary, CAST(n AS BIGINT) AS activity_count,
       n >= 15 AS wellness_eligible, ok AS bonus_eligible,
       round_even(CASE WHEN ok THEN s * 0.05 ELSE 0.0 END * 100, 0) / 100 AS bonus_amount,
       round_even((s + CASE WHEN ok THEN s * 0.05 ELSE 0.0 END) * 100, 0) / 100 AS new_salary,
       n <> n0 AS changed
FROM f
