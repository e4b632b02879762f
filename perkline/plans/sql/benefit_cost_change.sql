-- Costs of two monthly runs by key, the second minus the first; each run knows
-- only the roster changes and activity records that came before it.
WITH runs(run, d) AS (VALUES (1, DATE '2025-05-15'), (2, DATE '2025-06-15')),
seen AS (SELECT run, d, (d::VARCHAR || ' 09:00:00+00')::TIMESTAMPTZ AS instant FROM runs),
last AS (
    SELECT * FROM (
        SELECT run, e.*, row_number() OVER (PARTITION BY run, employee_id ORDER BY changed_at DESC, change_id DESC) AS rk
        FROM seen JOIN (SELECT DISTINCT * FROM roster_changes) e ON e.changed_at < seen.instant)
    WHERE rk = 1
),
roster AS (
    SELECT run, employee_id, gross_salary, commute_mode FROM seen, employees e
    WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.run = seen.run AND l.employee_id = e.employee_id)
    UNION ALL
    SELECT run, employee_id, gross_salary, commute_mode FROM last WHERE op <> 'delete'
),
counts AS (
    SELECT run, employee_id, count(*) AS n FROM seen JOIN activities a
        ON a.logged_at < seen.instant AND a.activity_date >= CAST(seen.d - INTERVAL 12 MONTH AS DATE)
    WHERE employee_id IS NOT NULL GROUP BY 1, 2
),
priced AS (
    SELECT r.run, r.employee_id,
           CAST(CASE WHEN r.employee_id IS NOT NULL AND commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                     THEN CAST(gross_salary AS DECIMAL(18,4)) * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END AS DECIMAL(28,10)) AS bonus,
           CAST(CASE WHEN coalesce(n, 0) >= 15 THEN 1250 ELSE 0 END AS DECIMAL(28,10)) AS wellness
    FROM roster r LEFT JOIN counts c ON c.run = r.run AND c.employee_id = r.employee_id
),
by_key AS (
    SELECT employee_id, min(run) AS a, max(run) AS b,
           coalesce(sum(bonus) FILTER (WHERE run = 2), 0) - coalesce(sum(bonus) FILTER (WHERE run = 1), 0) AS bonus,
           coalesce(sum(wellness) FILTER (WHERE run = 2), 0) - coalesce(sum(wellness) FILTER (WHERE run = 1), 0) AS wellness
    FROM priced GROUP BY employee_id
)
SELECT employee_id, CASE WHEN a = 2 THEN 'joined' WHEN b = 1 THEN 'left' ELSE 'stayed' END AS movement,
       CAST(bonus AS DECIMAL(38,10)) AS bonus_change, CAST(wellness AS DECIMAL(38,10)) AS wellness_change,
       CAST(bonus + wellness AS DECIMAL(38,10)) AS cost_change
FROM by_key
