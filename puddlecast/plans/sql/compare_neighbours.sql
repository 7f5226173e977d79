WITH stored AS (
  SELECT station_id, try_cast(date AS DATE) AS day, rainfall_mm,
         row_number() OVER (PARTITION BY station_id, try_cast(date AS DATE)
                            ORDER BY written_at DESC NULLS LAST, rainfall_mm DESC NULLS LAST) AS copy
  FROM daily_history
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) IS NOT NULL
), daily AS (
  SELECT station_id, day, rainfall_mm AS mm FROM stored
  WHERE copy = 1 AND rainfall_mm IS NOT NULL AND NOT isnan(rainfall_mm)
), placed AS (
  SELECT station_id, radians(lat) AS lat, radians(lon) AS lon FROM gauge_stations
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND station_id IN (SELECT station_id FROM daily)
), ranked AS (
  SELECT a.station_id, b.station_id AS other,
         row_number() OVER (PARTITION BY a.station_id ORDER BY
           pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2),
           b.station_id) AS rank
  FROM placed a JOIN placed b ON a.station_id <> b.station_id
), near AS (
  SELECT * FROM ranked WHERE rank <= 5
), compared AS (
  SELECT own.station_id, own.day, any_value(own.mm) AS mine, median(other.mm) AS middle,
         min(other.mm) AS driest, max(other.mm) AS wettest
  FROM daily own JOIN near ON near.station_id = own.station_id
  JOIN daily other ON other.station_id = near.other AND other.day = own.day
  GROUP BY own.station_id, own.day
)
SELECT p.station_id,
       coalesce((SELECT list(other ORDER BY rank) FROM near n WHERE n.station_id = p.station_id), []) AS neighbours,
       count(c.day) AS days,
       coalesce(sum(mine), 0) AS own_mm,
       coalesce(sum(middle), 0) AS neighbours_mm,
       count(*) FILTER (WHERE mine <= 0 AND driest > 0) AS dry_alone,
       count(*) FILTER (WHERE mine > 0 AND wettest <= 0) AS wet_alone
FROM placed p LEFT JOIN compared c ON c.station_id = p.station_id
GROUP BY p.station_id
