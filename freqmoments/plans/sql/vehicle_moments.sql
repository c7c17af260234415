-- query: vehicle_identity_moments
WITH p AS (SELECT plate, reg_state, count(*) AS freq FROM tickets GROUP BY plate, reg_state)
SELECT coalesce(sum(freq), 0)::BIGINT AS n, count(*)::BIGINT AS f0, coalesce(CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)), 0::DECIMAL(38,0)) AS f2,
  (SELECT count(*) FROM (SELECT DISTINCT plate FROM tickets))::BIGINT AS plate_f0 FROM p
