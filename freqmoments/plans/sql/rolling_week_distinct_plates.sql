-- query: rolling_7day_plate_f0
WITH dplates AS (SELECT CAST(read_at AS DATE) AS read_day, plate AS key FROM camera_reads),
ends AS (SELECT DISTINCT read_day AS window_end FROM dplates),
wplates AS (SELECT e.window_end, d.key FROM ends e JOIN dplates d ON d.read_day BETWEEN e.window_end - 6 AND e.window_end),
kmv_keys AS (SELECT DISTINCT window_end, key FROM wplates),
kmv_hashed AS (SELECT DISTINCT window_end, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT window_end, trial, h, row_number() OVER (PARTITION BY window_end, trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT window_end, trial, h FROM kmv_ranked WHERE rn <= 256),
kmv_est_trials AS (SELECT window_end, trial, count(*) AS retained,
    CASE WHEN count(*) < 256 THEN count(*)::DOUBLE ELSE 256::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY window_end, trial),
kmv_est AS (SELECT window_end, coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials GROUP BY window_end)
SELECT window_end AS read_day, f0_estimate FROM kmv_est
