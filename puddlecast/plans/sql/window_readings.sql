WITH pw0 AS (
  SELECT *,
    CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS sd,
    CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS ed
  FROM gauge_pulls),
pw1 AS (
  SELECT *, coalesce(mode IN ('latest', 'historical'), false) AS mode_ok,
    CASE WHEN mode = 'latest' THEN CAST(as_of - days AS DATE)
         WHEN mode = 'historical' AND (start_date IS NULL OR sd IS NOT NULL) AND (end_date IS NULL OR ed IS NOT NULL)
         THEN coalesce(sd, CAST(as_of - 90 AS DATE)) END AS ws,
    CASE WHEN mode = 'latest' AND days IS NOT NULL THEN as_of
         WHEN mode = 'historical' AND (start_date IS NULL OR sd IS NOT NULL) AND (end_date IS NULL OR ed IS NOT NULL)
         THEN coalesce(ed, as_of) END AS we0
  FROM pw0),
pw AS (SELECT *, CASE WHEN ws IS NOT NULL THEN we0 END AS we FROM pw1),
rd0 AS (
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
  FROM rd0)
SELECT pull_id,
  count(*) FILTER (WHERE CAST(ts AS DATE) BETWEEN ws AND we) AS inside,
  count(*) FILTER (WHERE ts IS NOT NULL AND NOT (CAST(ts AS DATE) BETWEEN ws AND we)) AS outside,
  count(*) FILTER (WHERE ts IS NULL) AS no_day
FROM rd JOIN pw USING (pull_id) WHERE ws IS NOT NULL AND we IS NOT NULL GROUP BY pull_id
