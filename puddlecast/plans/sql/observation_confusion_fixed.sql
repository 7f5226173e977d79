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
obs0 AS (SELECT DISTINCT ON (obs_id) * FROM track_observations ORDER BY obs_id),
obs1 AS (
  SELECT *, CASE WHEN regexp_matches(observed, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
      THEN make_timestamp(CAST(split_part(split_part(observed, ' ', 1), '/', 3) AS BIGINT),
                          CAST(split_part(observed, '/', 1) AS BIGINT),
                          CAST(split_part(observed, '/', 2) AS BIGINT),
                          CAST(split_part(split_part(observed, ' ', 2), ':', 1) AS BIGINT),
                          CAST(split_part(split_part(observed, ' ', 2), ':', 2) AS BIGINT),
                          CAST(split_part(split_part(observed, ' ', 2), ':', 3) AS DOUBLE)) END AS observed_at0
  FROM obs0),
obs AS (
  SELECT obs_id, station_id, observed_at0 AS observed_at, CAST(observed_at0 AS DATE) AS date, state AS label,
    CAST(CASE state WHEN 'Dry' THEN 0 WHEN 'Some puddles' THEN 1 WHEN 'Lots puddles' THEN 2 END AS INT) AS target
  FROM obs1 WHERE observed_at0 IS NOT NULL AND state IN ('Dry', 'Some puddles', 'Lots puddles')),
train AS (
  SELECT o.obs_id, o.station_id, o.date, f.rain_1d, f.rain_2d, f.rain_3d, f.rain_5d, f.rain_7d, o.target
  FROM obs o JOIN feat f USING (station_id, date)),
w AS (SELECT DISTINCT class_code, term, weight FROM condition_weights WHERE model_id = 'fixed-a'),
used AS (SELECT DISTINCT term FROM w WHERE term <> 'intercept'),
sc AS (
  SELECT s.obs_id, w.class_code,
    sum(w.weight * CASE w.term WHEN 'intercept' THEN 1.0 WHEN 'rain_1d' THEN s.rain_1d WHEN 'rain_2d' THEN s.rain_2d
        WHEN 'rain_3d' THEN s.rain_3d WHEN 'rain_5d' THEN s.rain_5d WHEN 'rain_7d' THEN s.rain_7d END) AS score
  FROM train s CROSS JOIN w GROUP BY s.obs_id, w.class_code),
best AS (
  SELECT obs_id, class_code AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY score DESC, class_code ASC) AS rn FROM sc)
  WHERE rn = 1),
nulls AS (
  SELECT s.obs_id,
    bool_or(CASE u.term WHEN 'rain_1d' THEN s.rain_1d WHEN 'rain_2d' THEN s.rain_2d WHEN 'rain_3d' THEN s.rain_3d
        WHEN 'rain_5d' THEN s.rain_5d WHEN 'rain_7d' THEN s.rain_7d END IS NULL) AS has_null
  FROM train s CROSS JOIN used u GROUP BY s.obs_id),
scored AS (
  SELECT s.*, CASE WHEN coalesce(n.has_null, false) THEN NULL ELSE CAST(b.prediction AS INT) END AS prediction,
    CASE WHEN coalesce(n.has_null, false) THEN NULL
         ELSE CASE b.prediction WHEN 0 THEN 'Dry' WHEN 1 THEN 'Some puddles' WHEN 2 THEN 'Lots puddles' END END AS prediction_label
  FROM train s JOIN best b USING (obs_id) LEFT JOIN nulls n USING (obs_id))
SELECT target, prediction, count(*) AS n FROM scored GROUP BY target, prediction
