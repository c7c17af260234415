-- query: join_skew_plates
WITH a AS (SELECT plate, count(*) AS tickets FROM tickets GROUP BY plate), b AS (SELECT plate, count(*) AS reads FROM camera_reads GROUP BY plate),
p AS (SELECT a.plate, tickets, reads, tickets::HUGEINT * reads::HUGEINT AS pairs FROM a JOIN b ON a.plate IS NOT DISTINCT FROM b.plate),
r AS (SELECT *, row_number() OVER (ORDER BY pairs DESC, plate ASC NULLS LAST) AS rank, sum(pairs) OVER () AS total,
    sum(pairs) OVER (ORDER BY pairs DESC, plate ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS running FROM p)
SELECT rank::INTEGER AS rank, plate, tickets, reads, pairs::DECIMAL(38,0) AS pairs, pairs::DOUBLE / total::DOUBLE AS join_share,
    running::DOUBLE / total::DOUBLE AS running_share
FROM r WHERE rank <= 100
