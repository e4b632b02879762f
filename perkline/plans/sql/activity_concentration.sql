WITH k AS (SELECT employee_id, count(*) AS n FROM activities WHERE employee_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, employee_id) AS rk FROM k),
t AS (SELECT (SELECT count(*) FROM activities) AS row_count, (SELECT count(*) FROM k) AS key_count)
SELECT row_count, key_count,
       (SELECT employee_id FROM r WHERE rk = 1) AS top_key,
       (SELECT n FROM r WHERE rk = 1) AS top_key_rows,
       (SELECT n FROM r WHERE rk = 1) / row_count AS top_key_share,
       (SELECT sum(n) FROM r WHERE rk <= ceil(key_count / 100.0)) / row_count AS top_1pct_share
FROM t
