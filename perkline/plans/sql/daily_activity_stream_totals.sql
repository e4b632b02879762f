WITH d AS (SELECT DISTINCT activity_id, activity_date, duration_min, logged_at FROM activities
           WHERE activity_date IS NOT NULL),
t AS (SELECT activity_date, count(*) AS row_count,
             count(*) FILTER (WHERE epoch_us(logged_at) < epoch(activity_date + 8) * 1000000) AS on_time,
             CAST(coalesce(sum(duration_min), 0) AS BIGINT) AS minutes
      FROM d GROUP BY 1)
SELECT activity_date, row_count, on_time, row_count - on_time AS late, minutes FROM t
