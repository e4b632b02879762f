WITH u AS (SELECT commute_mode, 1 AS r, 0 AS c FROM employees
           UNION ALL SELECT commute_mode, 0, 1 FROM roster_changes),
g AS (SELECT commute_mode, sum(r) AS roster_rows, sum(c) AS change_rows FROM u GROUP BY 1),
n AS (SELECT *, regexp_replace(lower(commute_mode), '^\s+|\s+$', '', 'g') AS normalized FROM g)
SELECT commute_mode, CAST(roster_rows AS BIGINT) AS roster_rows, CAST(change_rows AS BIGINT) AS change_rows,
       normalized,
       coalesce(contains(normalized, 'velo') OR contains(normalized, 'trottinette')
                OR contains(normalized, 'marche/running') OR contains(normalized, 'autres'), false) AS payroll_active,
       coalesce(contains(normalized, 'marche/running'), false) AS walk_rule,
       CASE WHEN commute_mode IN ('Marche/running', 'Marche', 'Vélo/Trottinette/Autres', 'Vélo') THEN 'Valide'
            ELSE 'Non-Valide' END AS cost_status,
       coalesce(commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres'), false) AS cost_bonus_mode
FROM n
