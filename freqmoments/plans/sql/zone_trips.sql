-- query: zone_trip_matrix
WITH r AS (
  SELECT DISTINCT read_id, plate, read_at, zone FROM camera_reads JOIN cameras USING (camera_id)
  WHERE plate NOT IN ('', 'NOPLATE')
),
b AS (
  SELECT *, coalesce(read_at > lag(read_at) OVER w + INTERVAL 30 MINUTE, true)::int AS begins
  FROM r WINDOW w AS (PARTITION BY plate ORDER BY read_at, read_id)
),
n AS (SELECT *, sum(begins) OVER (PARTITION BY plate ORDER BY read_at, read_id ROWS UNBOUNDED PRECEDING) AS run FROM b),
t AS (
  SELECT plate, run, arg_min(zone, (read_at, read_id)) AS from_zone, arg_max(zone, (read_at, read_id)) AS to_zone,
    epoch_us(max(read_at)) - epoch_us(min(read_at)) AS spent
  FROM n GROUP BY plate, run HAVING count(*) > 1
)
SELECT from_zone, to_zone, count(*) AS trips, count(DISTINCT plate) AS plates, avg(spent) / 6e7 AS mean_minutes FROM t GROUP BY ALL
