-- query: streaming_hourly_distinct_plates
WITH c AS (SELECT date_trunc('hour', read_at) AS window_start, plate FROM camera_reads
  WHERE received_at <= date_trunc('hour', read_at) + INTERVAL 3 HOUR)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS n,
  (count(DISTINCT plate) + max(CASE WHEN plate IS NULL THEN 1 ELSE 0 END))::BIGINT AS f0 FROM c GROUP BY window_start
