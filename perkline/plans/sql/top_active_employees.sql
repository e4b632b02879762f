WITH d AS (SELECT DISTINCT activity_id, employee_id, activity_date FROM activities),
c AS (SELECT employee_id, count(*) AS activities FROM d
      WHERE employee_id IS NOT NULL AND activity_date BETWEEN DATE '2024-06-15' AND DATE '2025-06-15' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY activities DESC, employee_id) AS rank_no FROM c)
SELECT CAST(rank_no AS INTEGER) AS rank_no, employee_id, activities,
       employee_id IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) AS in_roster
FROM r WHERE rank_no <= 100
