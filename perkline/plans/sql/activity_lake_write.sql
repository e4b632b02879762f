SELECT CAST(date_trunc('month', activity_date) AS DATE) AS activity_month, count(*) AS row_count,
       count(DISTINCT activity_id) AS distinct_ids
FROM activities GROUP BY 1
