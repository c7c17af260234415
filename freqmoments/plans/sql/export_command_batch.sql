-- query: moment_command_batch
WITH lines AS (SELECT line FROM ticket_lines WHERE line <> ''),
keys AS (SELECT nullif(CASE WHEN starts_with(line, '"') THEN substr(line, 2, strpos(substr(line, 2), '"') - 1) ELSE split_part(line, ',', 1) END, '') AS key FROM lines),
f AS (SELECT key, count(*) AS freq FROM keys GROUP BY key),
kmv_keys AS (SELECT DISTINCT key FROM keys),
kmv_hashed AS (SELECT DISTINCT t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT trial, h, row_number() OVER (PARTITION BY trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT trial, h FROM kmv_ranked WHERE rn <= 1024),
kmv_est_trials AS (SELECT trial, count(*) AS retained,
    CASE WHEN count(*) < 1024 THEN count(*)::DOUBLE ELSE 1024::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY trial),
kmv_est AS (SELECT coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials ),
tm_keys AS (SELECT DISTINCT key FROM keys),
tm AS (SELECT t.trial, max((CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT = 0 THEN 60 ELSE bit_count((('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT & -('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT) - 1) END))::INTEGER AS z FROM tm_keys, range(10) t(trial) GROUP BY t.trial),
tm_est AS (SELECT coalesce(pow(2.0, list_sort(list(z))[10 // 2 + 1] + 0.5), 0.0) AS f0_estimate FROM tm ),
tow_freqs AS (SELECT key, count(*) AS freq FROM keys GROUP BY key),
tow_words AS (SELECT freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM tow_freqs, range(1) w(wd)),
tow AS (SELECT (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM tow_words, range(60) b(bit) WHERE wd * 60 + b.bit < 30 GROUP BY wd * 60 + b.bit),
tow_est_rows AS (SELECT cell // 10 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM tow GROUP BY cell // 10),
tow_est_lists AS (SELECT list_sort(list(s)) AS ss FROM tow_est_rows ),
tow_est AS (SELECT CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (10)) + (10)) % (10)) // (10) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (20)) + (20)) % (20)) // (20) END AS DECIMAL(38,0)) AS f2_estimate FROM tow_est_lists)
SELECT * FROM (VALUES
  (1, 'exactF0', 'ok', (SELECT count(*) FROM f)::DOUBLE),
  (2, 'exactF2', 'ok', (SELECT sum(freq::HUGEINT * freq::HUGEINT) FROM f)::DOUBLE),
  (3, 'BJKST 1024 5', 'ok', (SELECT f0_estimate FROM kmv_est)),
  (4, 'tidemark 10', 'ok', (SELECT f0_estimate FROM tm_est)),
  (5, 'ToW 10 3', 'ok', (SELECT f2_estimate FROM tow_est)::DOUBLE),
  (6, 'BJKST 0 5', 'invalid', NULL),
  (7, 'median', 'invalid', NULL)) t(request_no, command, status, result)
