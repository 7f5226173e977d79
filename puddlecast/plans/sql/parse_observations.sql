WITH obs0 AS (SELECT DISTINCT ON (obs_id) * FROM track_observations ORDER BY obs_id),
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
SELECT * FROM obs
