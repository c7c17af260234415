-- query: csv_tow_f2_job
WITH lines AS (SELECT line FROM ticket_lines WHERE line <> ''),
keys AS (SELECT nullif(CASE WHEN starts_with(line, '"') THEN substr(line, 2, strpos(substr(line, 2), '"') - 1) ELSE split_part(line, ',', 1) END, '') AS key FROM lines),
tow_freqs AS (SELECT key, count(*) AS freq FROM keys GROUP BY key),
tow_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM tow_freqs, range(1) w(wd)),
tow AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM tow_words, range(60) b(bit) WHERE wd * 60 + b.bit < 30 GROUP BY wd * 60 + b.bit),
tow_est_rows AS (SELECT cell // 10 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM tow GROUP BY cell // 10),
tow_est_lists AS (SELECT list_sort(list(s)) AS ss FROM tow_est_rows ),
tow_est AS (SELECT CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (10)) + (10)) % (10)) // (10) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (20)) + (20)) % (20)) // (20) END AS DECIMAL(38,0)) AS f2_estimate FROM tow_est_lists)
SELECT coalesce(f2_estimate, 0::DECIMAL(38,0)) AS f2_estimate FROM (SELECT 1) LEFT JOIN tow_est ON true
