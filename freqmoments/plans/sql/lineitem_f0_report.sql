-- query: shared_f0_accuracy_report
WITH li AS (SELECT CAST(l_orderkey AS VARCHAR) AS key FROM lineitem),
kmv_keys AS (SELECT DISTINCT key FROM li),
kmv_hashed AS (SELECT DISTINCT t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT trial, h, row_number() OVER (PARTITION BY trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT trial, h FROM kmv_ranked WHERE rn <= 1024),
kmv_est_trials AS (SELECT trial, count(*) AS retained,
    CASE WHEN count(*) < 1024 THEN count(*)::DOUBLE ELSE 1024::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY trial),
kmv_est AS (SELECT coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials ),
tm_keys AS (SELECT DISTINCT key FROM li),
tm AS (SELECT t.trial, max((CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT = 0 THEN 60 ELSE bit_count((('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT & -('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT) - 1) END))::INTEGER AS z FROM tm_keys, range(10) t(trial) GROUP BY t.trial),
tm_est AS (SELECT coalesce(pow(2.0, list_sort(list(z))[10 // 2 + 1] + 0.5), 0.0) AS f0_estimate FROM tm ),
ex AS (SELECT count(*)::BIGINT AS exact FROM (SELECT DISTINCT key FROM li)),
est AS (SELECT 'bjkst' AS method, f0_estimate AS estimate FROM kmv_est UNION ALL SELECT 'tidemark', f0_estimate FROM tm_est)
SELECT method, estimate, exact, CASE WHEN exact = 0 THEN NULL ELSE (estimate - exact) / exact::DOUBLE END AS rel_error,
  coalesce(abs((estimate - exact) / nullif(exact::DOUBLE, 0)) <= 0.2, false) AS within_tolerance FROM est, ex
