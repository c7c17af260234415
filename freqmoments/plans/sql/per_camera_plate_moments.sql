-- query: per_camera_plate_moments
SELECT camera_id, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2
FROM (SELECT camera_id, plate, count(*) AS freq FROM camera_reads GROUP BY camera_id, plate) GROUP BY camera_id
