SELECT s.station_id, s.status,
  (SELECT count(*) FROM gauge_measures m WHERE m.station_id = s.station_id AND m.parameter IS DISTINCT FROM 'rainfall') AS other_measures
FROM gauge_stations s
WHERE NOT EXISTS (SELECT 1 FROM gauge_measures m WHERE m.station_id = s.station_id AND m.parameter = 'rainfall')
