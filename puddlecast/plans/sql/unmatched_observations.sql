WITH hist_parsed AS (
  SELECT station_id, rainfall_mm, written_at,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date
  FROM daily_history),
hist_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY written_at DESC NULLS LAST, rainfall_mm DESC NULLS LAST) AS rn
  FROM hist_parsed WHERE date IS NOT NULL),
hist AS (SELECT station_id, date, rainfall_mm FROM hist_ranked WHERE rn = 1),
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
  FROM obs1 WHERE observed_at0 IS NOT NULL AND state IN ('Dry', 'Some puddles', 'Lots puddles'))
SELECT o.obs_id, o.station_id, o.date,
  CASE WHEN NOT EXISTS (SELECT 1 FROM gauge_measures m WHERE m.station_id = o.station_id AND m.parameter = 'rainfall') THEN 'no_rain_measure'
       WHEN NOT EXISTS (SELECT 1 FROM hist h WHERE h.station_id = o.station_id) THEN 'no_history' ELSE 'no_day' END AS reason
FROM obs o WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.station_id = o.station_id AND h.date = o.date)
