WITH w AS (
    SELECT DISTINCT employee_id, CAST(date_trunc('week', activity_date) AS DATE) AS wk
    FROM activities WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL
), g AS (
    SELECT *, (date_diff('day', DATE '1970-01-05', wk) // 7)
              - row_number() OVER (PARTITION BY employee_id ORDER BY wk) AS grp
    FROM w
), s AS (SELECT employee_id, grp, count(*) AS len, min(wk) AS start FROM g GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY len DESC, start) AS rk FROM s)
SELECT employee_id, CAST((SELECT sum(len) FROM s WHERE s.employee_id = b.employee_id) AS INTEGER) AS active_weeks,
       CAST(len AS INTEGER) AS longest_streak_weeks, start AS longest_streak_start
FROM b WHERE rk = 1
