WITH r AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL),
a AS (SELECT employee_id, count(*) AS n FROM activities WHERE employee_id IS NOT NULL GROUP BY 1),
s AS (SELECT coalesce(r.employee_id, a.employee_id) AS spelling, r.employee_id IS NOT NULL AS in_roster, a.n
      FROM r FULL JOIN a ON r.employee_id = a.employee_id)
SELECT lower(spelling) AS lowered_key,
       list_sort(coalesce(list(spelling) FILTER (WHERE in_roster), [])) AS roster_spellings,
       list_sort(coalesce(list(spelling) FILTER (WHERE n IS NOT NULL), [])) AS activity_spellings,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS activity_rows,
       CAST(coalesce(sum(n) FILTER (WHERE in_roster), 0) AS BIGINT) AS exact_matched_rows
FROM s GROUP BY 1 HAVING count(*) >= 2
