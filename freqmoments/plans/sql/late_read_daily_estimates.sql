-- query: late_read_sketch_upsert
WITH dplates AS (SELECT CAST(read_at AS DATE) AS read_day, plate AS key FROM camera_reads),
late AS (SELECT CAST(read_at AS DATE) AS read_day, count(*) FILTER (WHERE received_at >= CAST(CAST(read_at AS DATE) + 2 AS TIMESTAMP))::BIGINT AS late_reads FROM camera_reads GROUP BY 1),
kmv_keys AS (SELECT DISTINCT read_day, key FROM dplates),
kmv_hashed AS (SELECT DISTINCT read_day, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT read_day, trial, h, row_number() OVER (PARTITION BY read_day, trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT read_day, trial, h FROM kmv_ranked WHERE rn <= 256),
kmv_est_trials AS (SELECT read_day, trial, count(*) AS retained,
    CASE WHEN count(*) < 256 THEN count(*)::DOUBLE ELSE 256::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM kmv GROUP BY read_day, trial),
kmv_est AS (SELECT read_day, coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials GROUP BY read_day)
SELECT e.read_day, l.late_reads, e.f0_estimate FROM kmv_est e JOIN late l ON e.read_day = l.read_day
