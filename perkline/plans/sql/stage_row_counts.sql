SELECT 'employees_read' AS stage, (SELECT count(*) FROM employees) AS row_count
UNION ALL SELECT 'activities_read', (SELECT count(*) FROM activities)
UNION ALL SELECT 'activity_counts',
    (SELECT count(DISTINCT lower(employee_id)) FROM activities
     WHERE activity_type IS NOT NULL AND activity_type <> '' AND employee_id IS NOT NULL)
UNION ALL SELECT 'payroll_written', (SELECT count(*) FROM employees)
