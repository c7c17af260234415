-- query: top_plates_by_frequency
-- query: streaming_top_plates
WITH f AS (SELECT plate, count(*)::BIGINT AS freq FROM camera_reads GROUP BY plate),
tot AS (SELECT sum(freq)::DOUBLE AS n, sum(freq::HUGEINT * freq::HUGEINT)::DOUBLE AS f2 FROM f),
r AS (SELECT plate, freq, row_number() OVER (ORDER BY freq DESC, plate ASC NULLS LAST) AS rank FROM f)
SELECT rank::INTEGER AS rank, plate, freq, freq::DOUBLE / tot.n AS row_share, freq::DOUBLE * freq::DOUBLE / tot.f2 AS f2_share
FROM r, tot WHERE rank <= 100
