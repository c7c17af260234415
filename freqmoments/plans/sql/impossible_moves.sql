-- query: impossible_plate_moves
WITH r AS (
  SELECT DISTINCT read_id, plate, read_at, lat, lon FROM camera_reads JOIN cameras USING (camera_id) WHERE plate IS NOT NULL
),
m AS (
  SELECT plate, read_at, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(read_at) OVER w AS at0
  FROM r WINDOW w AS (PARTITION BY plate ORDER BY read_at, read_id)
),
d AS (
  SELECT plate, read_at,
    2 * 6371 * asin(least(1, sqrt(sin(radians(lat - lat0) / 2) ** 2
      + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2)))
    > 200 * (epoch_us(read_at) - epoch_us(at0)) / 3.6e9 AS impossible
  FROM m WHERE at0 IS NOT NULL
)
SELECT plate, count(*) AS moves, count(*) FILTER (impossible) AS impossible_moves, min(read_at) FILTER (impossible) AS first_at
FROM d GROUP BY plate HAVING count(*) FILTER (impossible) > 0
