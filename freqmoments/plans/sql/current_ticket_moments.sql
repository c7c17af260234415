-- query: current_ticket_plate_moments
WITH cur AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY summons_id ORDER BY received_at DESC) = 1),
p AS (SELECT plate, count(*) AS freq FROM cur GROUP BY plate)
SELECT coalesce(sum(freq), 0)::BIGINT AS tickets, count(*)::BIGINT AS f0, coalesce(CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)), 0::DECIMAL(38,0)) AS f2 FROM p
