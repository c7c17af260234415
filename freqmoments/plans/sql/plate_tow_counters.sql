-- query: tow_sketch
WITH plates AS (SELECT plate AS key FROM camera_reads),
tow_freqs AS (SELECT key, count(*) AS freq FROM plates GROUP BY key),
tow_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM tow_freqs, range(5) w(wd)),
tow AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM tow_words, range(60) b(bit) WHERE wd * 60 + b.bit < 300 GROUP BY wd * 60 + b.bit)
SELECT 42 AS seed, 60 AS width, 5 AS depth, cell, z FROM tow
