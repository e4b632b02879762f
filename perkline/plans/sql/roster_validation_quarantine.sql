WITH rep AS (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
c AS (
    SELECT e.*, list_filter([
        CASE WHEN e.employee_id IS NULL THEN 'key_null' END,
        CASE WHEN regexp_matches(e.employee_id, '^\s|\s$') THEN 'key_spaces' END,
        CASE WHEN e.employee_id IN (SELECT employee_id FROM rep) THEN 'key_repeated' END,
        CASE WHEN e.gross_salary IS NULL THEN 'salary_null' END,
        CASE WHEN e.gross_salary <= 0 THEN 'salary_not_positive' END,
        CASE WHEN e.commute_mode IS NULL OR regexp_replace(e.commute_mode, '^\s+|\s+$', '', 'g') = ''
             THEN 'mode_missing' END,
        CASE WHEN e.commute_km IS NULL OR isnan(e.commute_km) OR e.commute_km < 0 THEN 'km_invalid' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM employees e
)
SELECT employee_id, gross_salary, home_address, commute_mode, commute_km, reasons FROM c WHERE len(reasons) > 0
