-- query: per_state_tow_f2
WITH splates AS (SELECT plate_state, plate AS key FROM camera_reads),
tow_freqs AS (SELECT plate_state, key, count(*) AS freq FROM splates GROUP BY plate_state, key),
tow_words AS (SELECT plate_state, freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM tow_freqs, range(5) w(wd)),
tow AS (SELECT plate_state, (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM tow_words, range(60) b(bit) WHERE wd * 60 + b.bit < 300 GROUP BY plate_state, wd * 60 + b.bit),
tow_est_rows AS (SELECT plate_state, cell // 60 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM tow GROUP BY plate_state, cell // 60),
tow_est_lists AS (SELECT plate_state, list_sort(list(s)) AS ss FROM tow_est_rows GROUP BY plate_state),
tow_est AS (SELECT plate_state, CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (60)) + (60)) % (60)) // (60) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (120)) + (120)) % (120)) // (120) END AS DECIMAL(38,0)) AS f2_estimate FROM tow_est_lists)
SELECT plate_state, f2_estimate FROM tow_est
