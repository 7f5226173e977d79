WITH hist_parsed AS (
  SELECT station_id, rainfall_mm, written_at,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date
  FROM daily_history),
hist_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY written_at DESC NULLS LAST, rainfall_mm DESC NULLS LAST) AS rn
  FROM hist_parsed WHERE date IS NOT NULL),
hist AS (SELECT station_id, date, rainfall_mm FROM hist_ranked WHERE rn = 1),
g AS (SELECT station_id, date, lag(date) OVER (PARTITION BY station_id ORDER BY date) AS prev FROM hist)
SELECT station_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end, CAST(date - prev - 1 AS INT) AS missing_days
FROM g WHERE date - prev > 1
