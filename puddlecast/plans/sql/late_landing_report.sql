SELECT p.pull_id, p.measure_id, p.pulled_at, p.landed_at,
  CAST(floor(date_diff('microsecond', p.pulled_at, p.landed_at) / 1000000.0) AS BIGINT) AS delay_s, count(*) AS overtaken_by
FROM gauge_pulls p JOIN gauge_pulls q ON q.measure_id = p.measure_id AND q.pull_id <> p.pull_id
  AND q.pulled_at > p.pulled_at AND q.landed_at < p.landed_at
GROUP BY p.pull_id, p.measure_id, p.pulled_at, p.landed_at
