WITH rd0 AS (
  SELECT pull_id, measure_id, date_time, value, reading_uri, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS tval,
    CASE WHEN regexp_matches(date_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') AND CAST(substr(date_time, 18, 2) AS INT) < 60
         THEN CAST(try_strptime(date_time, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) END AS ts
  FROM gauge_readings),
rd AS (
  SELECT *,
    date_time IS NOT NULL AND ts IS NULL AS malformed,
    CASE WHEN value IS NULL THEN 'missing' WHEN regexp_matches(tval, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN 'numeric'
         WHEN lower(tval) = 'nan' THEN 'nan' ELSE 'bad' END AS kind,
    CASE WHEN regexp_matches(tval, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tval AS DOUBLE)
         WHEN lower(tval) = 'nan' THEN CAST('NaN' AS DOUBLE) END AS v,
    CASE WHEN regexp_matches(tval, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
          AND CAST(TRY_CAST(tval AS DECIMAL(24,6)) AS DOUBLE) = TRY_CAST(tval AS DOUBLE)
         THEN TRY_CAST(tval AS DECIMAL(24,6)) END AS x
  FROM rd0),
ranges AS (
  SELECT measure_id, min(CAST(ts AS DATE)) AS earliest, max(CAST(ts AS DATE)) AS latest, count(*) AS readings
  FROM rd WHERE ts IS NOT NULL GROUP BY measure_id)
SELECT m.measure_id, m.station_id, r.earliest, r.latest, coalesce(r.readings, 0) AS readings
FROM gauge_measures m LEFT JOIN ranges r USING (measure_id) WHERE m.parameter = 'rainfall'
