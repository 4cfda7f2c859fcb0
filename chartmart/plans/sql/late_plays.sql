-- Per batch date: rows, missing times, late, on-time and ahead rows, and the largest delay.
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE played_at IS NULL) AS null_time,
       count(*) FILTER (WHERE CAST(played_at AS DATE) < run_date) AS late,
       count(*) FILTER (WHERE CAST(played_at AS DATE) = run_date) AS on_time,
       count(*) FILTER (WHERE CAST(played_at AS DATE) > run_date) AS ahead,
       CAST(max(CASE WHEN CAST(played_at AS DATE) < run_date THEN run_date - CAST(played_at AS DATE) END) AS INTEGER) AS max_days_late
FROM plays GROUP BY run_date
