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
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rn FROM feat) WHERE rn = 1),
w AS (SELECT DISTINCT class_code, term, weight FROM condition_weights WHERE model_id = 'fixed-a'),
used AS (SELECT DISTINCT term FROM w WHERE term <> 'intercept'),
sc AS (
  SELECT s.station_id, s.date, w.class_code,
    sum(w.weight * CASE w.term WHEN 'intercept' THEN 1.0 WHEN 'rain_1d' THEN s.rain_1d WHEN 'rain_2d' THEN s.rain_2d
        WHEN 'rain_3d' THEN s.rain_3d WHEN 'rain_5d' THEN s.rain_5d WHEN 'rain_7d' THEN s.rain_7d END) AS score
  FROM latest s CROSS JOIN w GROUP BY s.station_id, s.date, w.class_code),
best AS (
  SELECT station_id, date, class_code AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY score DESC, class_code ASC) AS rn FROM sc)
  WHERE rn = 1),
nulls AS (
  SELECT s.station_id, s.date,
    bool_or(CASE u.term WHEN 'rain_1d' THEN s.rain_1d WHEN 'rain_2d' THEN s.rain_2d WHEN 'rain_3d' THEN s.rain_3d
        WHEN 'rain_5d' THEN s.rain_5d WHEN 'rain_7d' THEN s.rain_7d END IS NULL) AS has_null
  FROM latest s CROSS JOIN used u GROUP BY s.station_id, s.date),
scored AS (
  SELECT s.*, CASE WHEN coalesce(n.has_null, false) THEN NULL ELSE CAST(b.prediction AS INT) END AS prediction,
    CASE WHEN coalesce(n.has_null, false) THEN NULL
         ELSE CASE b.prediction WHEN 0 THEN 'Dry' WHEN 1 THEN 'Some puddles' WHEN 2 THEN 'Lots puddles' END END AS prediction_label
  FROM latest s JOIN best b USING (station_id, date) LEFT JOIN nulls n USING (station_id, date))
SELECT st.basin, s.prediction_label, count(*) AS stations, max(s.date) AS newest
FROM scored s LEFT JOIN gauge_stations st USING (station_id) GROUP BY st.basin, s.prediction_label
