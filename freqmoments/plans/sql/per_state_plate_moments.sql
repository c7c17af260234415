-- query: per_state_plate_moments
SELECT plate_state, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT plate_state, plate, count(*) AS freq FROM camera_reads GROUP BY plate_state, plate) GROUP BY plate_state
