-- query: kmv_overlap_estimate
WITH tplates AS (SELECT plate AS key FROM tickets), plates AS (SELECT plate AS key FROM camera_reads),
ka_keys AS (SELECT DISTINCT key FROM tplates),
ka_hashed AS (SELECT DISTINCT t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM ka_keys, range(5) t(trial)),
ka_ranked AS (SELECT trial, h, row_number() OVER (PARTITION BY trial ORDER BY h) AS rn FROM ka_hashed),
ka AS (SELECT trial, h FROM ka_ranked WHERE rn <= 1024),
kb_keys AS (SELECT DISTINCT key FROM plates),
kb_hashed AS (SELECT DISTINCT t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kb_keys, range(5) t(trial)),
kb_ranked AS (SELECT trial, h, row_number() OVER (PARTITION BY trial ORDER BY h) AS rn FROM kb_hashed),
kb AS (SELECT trial, h FROM kb_ranked WHERE rn <= 1024),
tagged AS (SELECT trial, h, max(ina) AS ina, max(inb) AS inb FROM (SELECT trial, h, 1 AS ina, 0 AS inb FROM ka UNION ALL SELECT trial, h, 0, 1 FROM kb) GROUP BY trial, h),
u AS (SELECT * FROM tagged QUALIFY row_number() OVER (PARTITION BY trial ORDER BY h) <= 1024),
pt AS (SELECT trial, count(*) AS m, sum(ina * inb) AS i, max(h) AS mx FROM u GROUP BY trial),
tv AS (SELECT i::DOUBLE / m AS j, CASE WHEN m < 1024 THEN m::DOUBLE ELSE 1024::DOUBLE / ((mx + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS un FROM pt),
tv2 AS (SELECT j, un, j * un AS x FROM tv)
SELECT coalesce((CASE WHEN len(list_sort(list(j))) = 0 THEN NULL WHEN len(list_sort(list(j))) % 2 = 1 THEN list_sort(list(j))[len(list_sort(list(j))) // 2 + 1] ELSE (list_sort(list(j))[len(list_sort(list(j))) // 2] + list_sort(list(j))[len(list_sort(list(j))) // 2 + 1]) / 2 END), 0.0) AS jaccard, coalesce((CASE WHEN len(list_sort(list(un))) = 0 THEN NULL WHEN len(list_sort(list(un))) % 2 = 1 THEN list_sort(list(un))[len(list_sort(list(un))) // 2 + 1] ELSE (list_sort(list(un))[len(list_sort(list(un))) // 2] + list_sort(list(un))[len(list_sort(list(un))) // 2 + 1]) / 2 END), 0.0) AS union_f0,
  coalesce((CASE WHEN len(list_sort(list(x))) = 0 THEN NULL WHEN len(list_sort(list(x))) % 2 = 1 THEN list_sort(list(x))[len(list_sort(list(x))) // 2 + 1] ELSE (list_sort(list(x))[len(list_sort(list(x))) // 2] + list_sort(list(x))[len(list_sort(list(x))) // 2 + 1]) / 2 END), 0.0) AS intersection_f0 FROM tv2
