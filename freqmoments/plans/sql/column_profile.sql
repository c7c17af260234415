-- query: column_moment_profile
SELECT 'read_id' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT read_id, count(*) AS freq FROM camera_reads GROUP BY read_id)
UNION ALL
SELECT 'camera_id' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT camera_id, count(*) AS freq FROM camera_reads GROUP BY camera_id)
UNION ALL
SELECT 'plate' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT plate, count(*) AS freq FROM camera_reads GROUP BY plate)
UNION ALL
SELECT 'plate_state' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT plate_state, count(*) AS freq FROM camera_reads GROUP BY plate_state)
UNION ALL
SELECT 'read_at' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT read_at, count(*) AS freq FROM camera_reads GROUP BY read_at)
UNION ALL
SELECT 'received_at' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT received_at, count(*) AS freq FROM camera_reads GROUP BY received_at)
UNION ALL
SELECT 'confidence' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT confidence, count(*) AS freq FROM camera_reads GROUP BY confidence)
UNION ALL
SELECT 'lane' AS column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT lane, count(*) AS freq FROM camera_reads GROUP BY lane)
