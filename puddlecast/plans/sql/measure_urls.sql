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
pw AS (SELECT *, CASE WHEN ws IS NOT NULL THEN we0 END AS we FROM pw1)
SELECT pull_id, measure_id || '/readings?startdate=' || strftime(ws, '%Y-%m-%d') || '&enddate=' || strftime(we, '%Y-%m-%d')
  || '&_limit=' || CAST(item_limit AS VARCHAR) || '&_sorted' AS url,
  'http://hydro.example.org/id/stations/' || station_id || '/measures?parameter=rainfall&_limit=10000' AS listing_url
FROM pw WHERE mode_ok
