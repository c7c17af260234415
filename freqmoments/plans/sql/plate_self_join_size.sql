-- query: exact_f2
SELECT coalesce(CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)), 0::DECIMAL(38,0)) AS f2 FROM (SELECT plate, count(*) AS freq FROM camera_reads GROUP BY plate)
