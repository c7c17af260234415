-- query: daily_exact_moments
SELECT read_day, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM (SELECT CAST(read_at AS DATE) AS read_day, plate, count(*) AS freq FROM camera_reads GROUP BY 1, 2) GROUP BY read_day
