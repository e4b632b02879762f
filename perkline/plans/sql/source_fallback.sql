WITH s AS (SELECT DISTINCT sport FROM sport_declarations WHERE sport IS NOT NULL)
SELECT DISTINCT 'employee_id' AS kind, employee_id AS item_value, false AS fallback
FROM employees WHERE employee_id IS NOT NULL
UNION ALL SELECT 'sport', sport, false FROM s
UNION ALL SELECT 'sport', x, true
FROM (VALUES ('Course à pied'), ('Vélo'), ('Marche'), ('Natation')) v(x) WHERE NOT EXISTS (SELECT 1 FROM s)
