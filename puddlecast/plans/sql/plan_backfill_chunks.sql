WITH m AS (
  SELECT measure_id, greatest(1, CAST(floor((10000 * CAST(period_s AS BIGINT) - 1) / 86400) AS BIGINT)) AS c
  FROM gauge_measures WHERE parameter = 'rainfall'),
ch AS (SELECT measure_id, c, unnest(range(0, CAST(ceil((DATE '2025-12-31' - DATE '2025-09-01' + 1) / c) AS BIGINT))) AS i FROM m)
SELECT measure_id, CAST(i + 1 AS INT) AS chunk_no, CAST(DATE '2025-09-01' + CAST(i * c AS INT) AS DATE) AS chunk_start,
  CAST(least(DATE '2025-09-01' + CAST(i * c + c - 1 AS INT), DATE '2025-12-31') AS DATE) AS chunk_end FROM ch
