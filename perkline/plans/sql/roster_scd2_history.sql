WITH ev AS (SELECT DISTINCT * FROM roster_changes),
o AS (SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at, change_id) AS nxt FROM ev)
SELECT change_id, employee_id, op, changed_at AS valid_from, nxt AS valid_to,
       nxt IS NULL AND op <> 'delete' AS is_current, gross_salary, home_address, commute_mode, commute_km
FROM o
