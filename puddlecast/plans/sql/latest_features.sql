WITH hist_parsed AS (
  SELECT station_id, rainfall_mm, written_at,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date
  FROM daily_history),
hist_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY written_at DESC NULLS LAST, rainfall_mm DESC NULLS LAST) AS rn
  FROM hist_parsed WHERE date IS NOT NULL),
hist AS (SELECT station_id, date, rainfall_mm FROM hist_ranked WHERE rn = 1),
feat AS (
  SELECT station_id, date, rainfall_mm,
    sum(rainfall_mm) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS rain_1d,
    sum(rainfall_mm) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS rain_2d,
    sum(rainfall_mm) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rain_3d,
    sum(rainfall_mm) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rain_5d,
    sum(rainfall_mm) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rain_7d
  FROM hist),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rn FROM feat) WHERE rn = 1)
SELECT station_id, date, rainfall_mm, rain_1d, rain_2d, rain_3d, rain_5d, rain_7d FROM latest
