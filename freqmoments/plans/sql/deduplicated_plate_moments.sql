-- query: deduplicated_plate_f2
SELECT coalesce(sum(freq), 0)::BIGINT AS n, count(*)::BIGINT AS f0, coalesce(CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)), 0::DECIMAL(38,0)) AS f2 FROM (SELECT plate, count(*) AS freq FROM (SELECT DISTINCT * FROM camera_reads) GROUP BY plate)
