-- query: csv_bjkst_f0_job
WITH lines AS (SELECT line FROM ticket_lines WHERE line <> ''),
keys AS (SELECT nullif(CASE WHEN starts_with(line, '"') THEN substr(line, 2, strpos(substr(line, 2), '"') - 1) ELSE split_part(line, ',', 1) END, '') AS key FROM lines),
kmv_keys AS (SELECT DISTINCT key FROM keys),
kmv_hashed AS (SELECT DISTINCT t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT trial, h, row_number() OVER (PARTITION BY trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT trial, h FROM kmv_ranked WHERE rn <= 1024),
kmv_est_trials AS (SELECT trial, count(*) AS retained,
    CASE WHEN count(*) < 1024 THEN count(*)::DOUBLE ELSE 1024::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY trial),
kmv_est AS (SELECT coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials )
SELECT f0_estimate FROM kmv_est
