-- query: exact_join_size
WITH a AS (SELECT plate, count(*) AS fa FROM tickets GROUP BY plate), b AS (SELECT plate, count(*) AS fb FROM camera_reads GROUP BY plate)
SELECT coalesce(CAST(sum(fa::HUGEINT * fb::HUGEINT) AS DECIMAL(38,0)), 0::DECIMAL(38,0)) AS join_size FROM a JOIN b ON a.plate IS NOT DISTINCT FROM b.plate
