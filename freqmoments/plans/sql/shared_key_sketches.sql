-- query: shared_key_sketch_estimates
WITH src AS (SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, CAST(l_orderkey AS VARCHAR) AS key FROM lineitem UNION ALL SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, CAST(l_partkey AS VARCHAR) AS key FROM lineitem UNION ALL SELECT 'orders' AS table_name, 'o_custkey' AS column_name, CAST(o_custkey AS VARCHAR) AS key FROM orders UNION ALL SELECT 'events' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS key FROM events UNION ALL SELECT 'events' AS table_name, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS key FROM events UNION ALL SELECT 'events' AS table_name, 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS key FROM events UNION ALL SELECT 'documents' AS table_name, 'text' AS column_name, CAST(text AS VARCHAR) AS key FROM documents),
kmv_keys AS (SELECT DISTINCT table_name, column_name, key FROM src),
kmv_hashed AS (SELECT DISTINCT table_name, column_name, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT table_name, column_name, trial, h, row_number() OVER (PARTITION BY table_name, column_name, trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT table_name, column_name, trial, h FROM kmv_ranked WHERE rn <= 1024),
kmv_est_trials AS (SELECT table_name, column_name, trial, count(*) AS retained,
    CASE WHEN count(*) < 1024 THEN count(*)::DOUBLE ELSE 1024::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY table_name, column_name, trial),
kmv_est AS (SELECT table_name, column_name, coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials GROUP BY table_name, column_name),
tm_keys AS (SELECT DISTINCT table_name, column_name, key FROM src),
tm AS (SELECT table_name, column_name, t.trial, max((CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT = 0 THEN 60 ELSE bit_count((('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT & -('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT) - 1) END))::INTEGER AS z FROM tm_keys, range(10) t(trial) GROUP BY table_name, column_name, t.trial),
tm_est AS (SELECT table_name, column_name, coalesce(pow(2.0, list_sort(list(z))[10 // 2 + 1] + 0.5), 0.0) AS f0_estimate FROM tm GROUP BY table_name, column_name),
tow_freqs AS (SELECT table_name, column_name, key, count(*) AS freq FROM src GROUP BY table_name, column_name, key),
tow_words AS (SELECT table_name, column_name, freq, w.wd, ('0x' || substr(md5(concat_ws(':', '42', CAST(w.wd AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM tow_freqs, range(5) w(wd)),
tow AS (SELECT table_name, column_name, (wd * 60 + b.bit)::INTEGER AS cell, sum(freq * (1 - 2 * ((h >> b.bit) & 1)))::BIGINT AS z
  FROM tow_words, range(60) b(bit) WHERE wd * 60 + b.bit < 300 GROUP BY table_name, column_name, wd * 60 + b.bit),
tow_est_rows AS (SELECT table_name, column_name, cell // 60 AS r, sum(z::HUGEINT * z::HUGEINT) AS s FROM tow GROUP BY table_name, column_name, cell // 60),
tow_est_lists AS (SELECT table_name, column_name, list_sort(list(s)) AS ss FROM tow_est_rows GROUP BY table_name, column_name),
tow_est AS (SELECT table_name, column_name, CAST(CASE WHEN len(ss) % 2 = 1 THEN ((ss[len(ss) // 2 + 1]) - (((ss[len(ss) // 2 + 1]) % (60)) + (60)) % (60)) // (60) ELSE (((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) - ((((ss[len(ss) // 2] + ss[len(ss) // 2 + 1])) % (120)) + (120)) % (120)) // (120) END AS DECIMAL(38,0)) AS f2_estimate FROM tow_est_lists)
SELECT k.table_name, k.column_name, k.f0_estimate AS bjkst_f0, t.f0_estimate AS tidemark_f0, w.f2_estimate AS tow_f2
FROM kmv_est k JOIN tm_est t USING (table_name, column_name) JOIN tow_est w USING (table_name, column_name)
