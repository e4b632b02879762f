SELECT employee_id, CAST(date_trunc('month', activity_date) AS DATE) AS activity_month, count(*) AS row_count,
       count(DISTINCT activity_id) AS distinct_ids, CAST(coalesce(sum(duration_min), 0) AS BIGINT) AS minutes,
       CAST(coalesce(sum(distance_km), 0.0) AS DOUBLE) AS km
FROM activities WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL
GROUP BY 1, 2
