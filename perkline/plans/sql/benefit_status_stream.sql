-- Payroll rules over the roster after all HR changes and each activity id once.
WITH ev AS (SELECT DISTINCT * FROM roster_changes ),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                                                     ORDER BY changed_at DESC, change_id DESC) AS rk FROM ev)
         WHERE rk = 1),
merged AS (
SELECT employee_id, gross_salary, home_address, commute_mode, commute_km FROM employees
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM last)
UNION ALL
SELECT employee_id, gross_salary, home_address, commute_mode, commute_km FROM last WHERE op <> 'delete'
), counts AS (
    SELECT lower(employee_id) AS k, count(*) AS n
    FROM (SELECT DISTINCT ON (activity_id) * FROM activities ORDER BY activity_id, logged_at)
    WHERE activity_type IS NOT NULL AND activity_type <> '' AND employee_id IS NOT NULL
    GROUP BY 1
), r AS (
    SELECT lower(employee_id) AS employee_id,
           CAST(gross_salary AS DOUBLE) AS s,
           regexp_replace(lower(commute_mode), '^\s+|\s+$', '', 'g') AS m,
           commute_km AS km
    FROM merged
), f AS (
    SELECT r.employee_id, s, coalesce(c.n, 0) AS n,
           coalesce(contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'marche/running')
                    OR contains(m, 'autres'), false)
           AND coalesce(km <= CASE WHEN contains(m, 'marche/running') THEN 15.0
                                   WHEN contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'autres')
                                   THEN 25.0 END, false) AS ok
    FROM r LEFT JOIN counts c ON r.employee_id = c.k
)
SELECT employee_id,
       round_even(s * 100, 0) / 100 AS gross_salary,
       CAST(n AS BIGINT) AS activity_count,
       n >= 15 AS wellness_eligible,
       ok AS bonus_eligible,
       round_even(CASE WHEN ok THEN s * 0.05 ELSE 0.0 END * 100, 0) / 100 AS bonus_amount,
       round_even((s + CASE WHEN ok THEN s * 0.05 ELSE 0.0 END) * 100, 0) / 100 AS new_salary
FROM f
