-- query: f2_accuracy_report
WITH plates AS (SELECT plate AS key FROM camera_reads),
f AS (SELECT key, count(*) AS freq FROM plates GROUP BY key),
ex AS (SELECT CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS exact FROM f),
t10_freqs AS (SELECT key, count(*) AS freq FROM plates GROUP BY key),
t10_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM t10_freqs, range(1) w(wd)),
t10 AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM t10_words, range(60) b(bit) WHERE wd * 60 + b.bit < 30 GROUP BY wd * 60 + b.bit),
e10_rows AS (SELECT cell // 10 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM t10 GROUP BY cell // 10),
e10_lists AS (SELECT list_sort(list(s)) AS ss FROM e10_rows ),
e10 AS (SELECT CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (10)) + (10)) % (10)) // (10) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (20)) + (20)) % (20)) // (20) END AS DECIMAL(38,0)) AS f2_estimate FROM e10_lists),
t60_freqs AS (SELECT key, count(*) AS freq FROM plates GROUP BY key),
t60_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM t60_freqs, range(5) w(wd)),
t60 AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM t60_words, range(60) b(bit) WHERE wd * 60 + b.bit < 300 GROUP BY wd * 60 + b.bit),
e60_rows AS (SELECT cell // 60 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM t60 GROUP BY cell // 60),
e60_lists AS (SELECT list_sort(list(s)) AS ss FROM e60_rows ),
e60 AS (SELECT CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (60)) + (60)) % (60)) // (60) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (120)) + (120)) % (120)) // (120) END AS DECIMAL(38,0)) AS f2_estimate FROM e60_lists),
t200_freqs AS (SELECT key, count(*) AS freq FROM plates GROUP BY key),
t200_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM t200_freqs, range(24) w(wd)),
t200 AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM t200_words, range(60) b(bit) WHERE wd * 60 + b.bit < 1400 GROUP BY wd * 60 + b.bit),
e200_rows AS (SELECT cell // 200 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM t200 GROUP BY cell // 200),
e200_lists AS (SELECT list_sort(list(s)) AS ss FROM e200_rows ),
e200 AS (SELECT CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (200)) + (200)) % (200)) // (200) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (400)) + (400)) % (400)) // (400) END AS DECIMAL(38,0)) AS f2_estimate FROM e200_lists),
est AS (SELECT 10 AS width, 3 AS depth, f2_estimate AS estimate FROM e10 UNION ALL SELECT 60 AS width, 5 AS depth, f2_estimate AS estimate FROM e60 UNION ALL SELECT 200 AS width, 7 AS depth, f2_estimate AS estimate FROM e200)
SELECT width, depth, estimate, exact, CASE WHEN exact = 0 THEN NULL ELSE (estimate::DOUBLE - exact::DOUBLE) / exact::DOUBLE END AS rel_error,
  coalesce(abs((estimate::DOUBLE - exact::DOUBLE) / nullif(exact::DOUBLE, 0)) <= 0.2, false) AS within_tolerance FROM est, ex
