-- Declared-mode rules: exact labels, status null for a null key, no distance.
SELECT employee_id,
       gross_salary AS gross_salary_raw,
       home_address,
       commute_mode,
       CAST(gross_salary AS DECIMAL(18,4)) AS gross_salary,
       CASE WHEN employee_id IS NULL THEN NULL
            WHEN commute_mode IN ('Marche/running', 'Marche', 'Vélo/Trottinette/Autres', 'Vélo') THEN 'Valide'
            ELSE 'Non-Valide' END AS commute_status,
       coalesce(commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND employee_id IS NOT NULL, false)
           AS bonus_eligible
FROM employees
