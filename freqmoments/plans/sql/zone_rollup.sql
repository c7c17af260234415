-- query: zone_rollup_f0
WITH zplates AS (SELECT c.zone, r.plate AS key FROM camera_reads r LEFT JOIN cameras c ON r.camera_id = c.camera_id),
kmv_keys AS (SELECT DISTINCT zone, key FROM zplates),
kmv_hashed AS (SELECT DISTINCT zone, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT zone, trial, h, row_number() OVER (PARTITION BY zone, trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT zone, trial, h FROM kmv_ranked WHERE rn <= 256),
kmv_est_trials AS (SELECT zone, trial, count(*) AS retained,
    CASE WHEN count(*) < 256 THEN count(*)::DOUBLE ELSE 256::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY zone, trial),
kmv_est AS (SELECT zone, coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials GROUP BY zone),
city_keys AS (SELECT DISTINCT key FROM zplates),
city_hashed AS (SELECT DISTINCT t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM city_keys, range(5) t(trial)),
city_ranked AS (SELECT trial, h, row_number() OVER (PARTITION BY trial ORDER BY h) AS rn FROM city_hashed),
city AS (SELECT trial, h FROM city_ranked WHERE rn <= 256),
city_est_trials AS (SELECT trial, count(*) AS retained,
    CASE WHEN count(*) < 256 THEN count(*)::DOUBLE ELSE 256::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM city GROUP BY trial),
city_est AS (SELECT coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM city_est_trials )
SELECT false AS is_total, zone, f0_estimate FROM kmv_est
UNION ALL SELECT true AS is_total, NULL AS zone, f0_estimate FROM city_est
