WITH p AS (
    SELECT round_even(CASE WHEN coalesce(contains(m, 'velo') OR contains(m, 'trottinette')
                                         OR contains(m, 'marche/running') OR contains(m, 'autres'), false)
                                AND coalesce(km <= CASE WHEN contains(m, 'marche/running') THEN 15.0
                                                        WHEN contains(m, 'velo') OR contains(m, 'trottinette')
                                                             OR contains(m, 'autres') THEN 25.0 END, false)
                           THEN s * 0.05 ELSE 0.0 END * 100, 0) / 100 AS b
    FROM (SELECT CAST(gross_salary AS DOUBLE) AS s, commute_km AS km,
                 regexp_replace(lower(commute_mode), '^\s+|\s+$', '', 'g') AS m FROM employees)
), s AS (
    SELECT count(*) AS employees, count(*) FILTER (WHERE b > 0) AS payouts,
           CAST(coalesce(sum(CAST(b AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_bonus
    FROM p
)
SELECT employees, payouts, total_bonus,
       CAST(json_object('text', printf('Payroll run complete: %d employees, %d bonus payouts, %s € in bonuses.',
                                       employees, payouts, format('{:,.2f}', CAST(total_bonus AS DOUBLE))))
            AS VARCHAR) AS message
FROM s
