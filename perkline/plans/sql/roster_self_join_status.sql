WITH st AS (
    SELECT employee_id AS k,
           CASE WHEN commute_mode IN ('Marche/running', 'Marche', 'Vélo/Trottinette/Autres', 'Vélo')
                THEN 'Valide' ELSE 'Non-Valide' END AS commute_status
    FROM employees
)
SELECT e.employee_id, e.gross_salary AS gross_salary_raw, e.home_address, e.commute_mode,
       CAST(e.gross_salary AS DECIMAL(18,4)) AS gross_salary, st.commute_status,
       coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND st.commute_status = 'Valide',
                false) AS bonus_eligible
FROM employees e LEFT JOIN st ON e.employee_id = st.k
