WITH g AS (
  SELECT pull_id, reading_uri, count(*) AS n,
    count(DISTINCT coalesce(date_time, chr(0) || 'null')) > 1 OR count(DISTINCT coalesce(value, chr(0) || 'null')) > 1 AS conflict
  FROM gauge_readings GROUP BY pull_id, reading_uri HAVING count(*) >= 2)
SELECT pull_id, count(*) AS repeated_items, sum(n - 1) AS extra_rows, count(*) FILTER (WHERE conflict) AS conflicting
FROM g GROUP BY pull_id
