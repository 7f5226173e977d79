SELECT state, count(*) AS n, coalesce(state IN ('Dry', 'Some puddles', 'Lots puddles'), false) AS known
FROM (SELECT DISTINCT ON (obs_id) * FROM track_observations ORDER BY obs_id) GROUP BY state
