-- Brute force: the trailing count at every activity date of every key.
WITH d AS (SELECT DISTINCT activity_id, employee_id, activity_date FROM activities
           WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL),
days AS (SELECT DISTINCT employee_id, activity_date AS day FROM d),
n AS (SELECT days.employee_id, days.day, count(*) AS n12 FROM days JOIN d
        ON d.employee_id = days.employee_id
       AND d.activity_date BETWEEN CAST(days.day - INTERVAL 12 MONTH AS DATE) AND days.day
      GROUP BY 1, 2),
f AS (SELECT employee_id, min(day) AS first_eligible_date FROM n WHERE n12 >= 15 GROUP BY 1),
k AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL)
SELECT k.employee_id, f.first_eligible_date, n.n12 AS count_on_that_date
FROM k LEFT JOIN f ON k.employee_id = f.employee_id
LEFT JOIN n ON n.employee_id = f.employee_id AND n.day = f.first_eligible_date
