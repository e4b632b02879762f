WITH cn AS (
    SELECT employee_id AS k, count(*) AS n FROM activities
    WHERE activity_date >= DATE '2024-06-15' AND employee_id IS NOT NULL GROUP BY 1
), c AS (
    SELECT CASE WHEN e.employee_id IS NULL THEN NULL
                WHEN e.commute_mode IN ('Marche/running', 'Marche', 'Vélo/Trottinette/Autres', 'Vélo') THEN 'Valide'
                ELSE 'Non-Valide' END AS commute_status,
           CAST(floor(CAST(e.gross_salary AS DECIMAL(18,4)) / 10000) * 10000 AS BIGINT) AS salary_band_start,
           coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND e.employee_id IS NOT NULL,
                    false) AS bonus_eligible,
           coalesce(cn.n, 0) >= 15 AS wellness_eligible,
           CAST(CASE WHEN coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                                   AND e.employee_id IS NOT NULL, false)
                     THEN CAST(e.gross_salary AS DECIMAL(18,4)) * CAST(0.05 AS DECIMAL(9,6)) ELSE 0 END
                AS DECIMAL(28,10)) AS bonus_cost
    FROM employees e LEFT JOIN cn ON e.employee_id = cn.k
), t AS (SELECT *, CAST(bonus_cost + CASE WHEN wellness_eligible THEN 1250 ELSE 0 END AS DECIMAL(28,10)) AS total_cost
         FROM c)
SELECT CASE grouping(commute_status, salary_band_start) WHEN 0 THEN 'band' WHEN 1 THEN 'status' ELSE 'all' END
           AS rollup_level,
       commute_status, salary_band_start, count(*) AS employees,
       count(*) FILTER (WHERE bonus_eligible) AS bonus_eligible,
       count(*) FILTER (WHERE wellness_eligible) AS wellness_eligible,
       CAST(coalesce(sum(bonus_cost), 0) AS DECIMAL(38,10)) AS bonus_cost,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(38,10)) AS total_cost
FROM t GROUP BY ROLLUP (commute_status, salary_band_start)
