-- query: tow_join_size_estimate
WITH tplates AS (SELECT plate AS key FROM tickets), plates AS (SELECT plate AS key FROM camera_reads),
ta_freqs AS (SELECT key, count(*) AS freq FROM tplates GROUP BY key),
ta_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM ta_freqs, range(5) w(wd)),
ta AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM ta_words, range(60) b(bit) WHERE wd * 60 + b.bit < 300 GROUP BY wd * 60 + b.bit),
tb_freqs AS (SELECT key, count(*) AS freq FROM plates GROUP BY key),
tb_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM tb_freqs, range(5) w(wd)),
tb AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM tb_words, range(60) b(bit) WHERE wd * 60 + b.bit < 300 GROUP BY wd * 60 + b.bit),
pr AS (SELECT coalesce(ta.cell, tb.cell) AS cell, coalesce(ta.z, 0)::HUGEINT * coalesce(tb.z, 0)::HUGEINT AS p FROM ta FULL JOIN tb ON ta.cell = tb.cell),
je_rows AS (SELECT cell // 60 AS r, sum(p) AS s FROM pr GROUP BY cell // 60),
je_lists AS (SELECT list_sort(list(s)) AS ss FROM je_rows ),
je AS (SELECT CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (60)) + (60)) % (60)) // (60) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (120)) + (120)) % (120)) // (120) END AS DECIMAL(38,0)) AS join_estimate FROM je_lists)
SELECT join_estimate FROM je
