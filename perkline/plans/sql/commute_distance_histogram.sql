WITH e AS (SELECT *, regexp_replace(lower(commute_mode), '^\s+|\s+$', '', 'g') AS m FROM employees),
c AS (
    SELECT CASE WHEN coalesce(contains(m, 'marche/running'), false) THEN 'walk'
                WHEN coalesce(contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'autres'), false)
                THEN 'ride' ELSE 'other' END AS rule_class,
           CASE WHEN commute_km IS NOT NULL AND NOT isnan(commute_km) THEN 5 * floor(commute_km / 5) END
               AS bin_start_km,
           coalesce(contains(m, 'velo') OR contains(m, 'trottinette') OR contains(m, 'marche/running')
                    OR contains(m, 'autres'), false)
           AND coalesce(commute_km <= CASE WHEN contains(m, 'marche/running') THEN 15.0
                                           WHEN contains(m, 'velo') OR contains(m, 'trottinette')
                                                OR contains(m, 'autres') THEN 25.0 END, false) AS ok
    FROM e
)
SELECT rule_class, CAST(bin_start_km AS DOUBLE) AS bin_start_km, count(*) AS row_count,
       count(*) FILTER (WHERE ok) AS within_cap
FROM c GROUP BY 1, 2
