WITH hist_parsed AS (
  SELECT station_id, rainfall_mm, written_at,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date
  FROM daily_history),
hist_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY written_at DESC NULLS LAST, rainfall_mm DESC NULLS LAST) AS rn
  FROM hist_parsed WHERE date IS NOT NULL),
hist AS (SELECT station_id, date, rainfall_mm FROM hist_ranked WHERE rn = 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS INT) AS rank FROM hist),
t AS (SELECT *, max(rainfall_mm) OVER (PARTITION BY station_id) AS max_mm FROM r WHERE rank <= 7)
SELECT station_id, rank, date, rainfall_mm, max_mm,
  CASE WHEN rainfall_mm IS NULL THEN NULL WHEN max_mm > 0 THEN rainfall_mm / max_mm * 100 ELSE 0.0 END AS pct FROM t
