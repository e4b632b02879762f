WITH st AS (
    SELECT *, CASE WHEN commute_mode IN ('Marche/running', 'Marche', 'Vélo/Trottinette/Autres', 'Vélo')
                   THEN 'Valide' ELSE 'Non-Valide' END AS status
    FROM employees
)
SELECT e.employee_id, e.gross_salary AS gross_salary_raw, e.home_address, e.commute_mode,
       CAST(e.gross_salary AS DECIMAL(18,4)) AS gross_salary,
       CASE WHEN e.employee_id IS NOT NULL THEN e.status END AS commute_status,
       coalesce(e.employee_id IS NOT NULL AND e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres'), false)
           AS bonus_eligible,
       (SELECT count(*) FROM st m WHERE m.employee_id = e.employee_id) AS linked_rows,
       (SELECT count(*) FROM st m WHERE m.employee_id = e.employee_id AND m.status = 'Valide') AS valid_links
FROM st e
