-- query: daily_kmv_sketches
-- query: streaming_daily_sketch_upsert
WITH dplates AS (SELECT CAST(read_at AS DATE) AS read_day, plate AS key FROM camera_reads),
kmv_keys AS (SELECT DISTINCT read_day, key FROM dplates),
kmv_hashed AS (SELECT DISTINCT read_day, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT read_day, trial, h, row_number() OVER (PARTITION BY read_day, trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT read_day, trial, h FROM kmv_ranked WHERE rn <= 256)
SELECT read_day, 42 AS seed, 256 AS k, 5 AS trials, trial::INTEGER AS trial, h FROM kmv
