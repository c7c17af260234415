-- query: per_state_bjkst_f0
WITH splates AS (SELECT plate_state, plate AS key FROM camera_reads),
kmv_keys AS (SELECT DISTINCT plate_state, key FROM splates),
kmv_hashed AS (SELECT DISTINCT plate_state, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT plate_state, trial, h, row_number() OVER (PARTITION BY plate_state, trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT plate_state, trial, h FROM kmv_ranked WHERE rn <= 1024),
kmv_est_trials AS (SELECT plate_state, trial, count(*) AS retained,
    CASE WHEN count(*) < 1024 THEN count(*)::DOUBLE ELSE 1024::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY plate_state, trial),
kmv_est AS (SELECT plate_state, coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials GROUP BY plate_state)
SELECT plate_state, f0_estimate FROM kmv_est
