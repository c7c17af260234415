-- query: frequency_table_moments
WITH rows AS (SELECT 'camera_reads' AS source, plate FROM camera_reads UNION ALL SELECT 'tickets', plate FROM tickets
    UNION ALL SELECT 'both', plate FROM camera_reads UNION ALL SELECT 'both', plate FROM tickets),
freqs AS (SELECT source, plate, count(*) AS freq FROM rows GROUP BY source, plate),
hashed AS (SELECT source, freq, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), plate)), 1, 15))::BIGINT AS h FROM freqs, range(10) t(trial)),
kept AS (SELECT source, trial, h FROM (SELECT DISTINCT source, trial, h FROM hashed WHERE trial < 5)
    QUALIFY row_number() OVER (PARTITION BY source, trial ORDER BY h) <= 1024),
trials AS (SELECT source, trial, CASE WHEN count(*) < 1024 THEN count(*)::DOUBLE
    ELSE 1024::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate FROM kept GROUP BY source, trial),
bottom AS (SELECT source, list_sort(list(estimate))[3] AS bjkst_f0 FROM trials GROUP BY source),
registers AS (SELECT source, trial, max(CASE WHEN h = 0 THEN 60 ELSE bit_count((h & -h) - 1) END) AS z FROM hashed GROUP BY source, trial),
tide AS (SELECT source, pow(2.0, list_sort(list(z))[6] + 0.5) AS tidemark_f0 FROM registers GROUP BY source),
cells AS (SELECT source, trial * 60 + b.bit AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1))) AS z
    FROM hashed, range(60) b(bit) WHERE trial < 5 GROUP BY source, trial * 60 + b.bit),
sums AS (SELECT source, cell // 60 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM cells GROUP BY source, cell // 60),
tow AS (SELECT source, CAST(list_sort(list(s))[3] // 60 AS DECIMAL(38,0)) AS tow_f2 FROM sums GROUP BY source),
exact AS (SELECT source, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM freqs GROUP BY source)
SELECT * FROM exact JOIN bottom USING (source) JOIN tide USING (source) JOIN tow USING (source)
