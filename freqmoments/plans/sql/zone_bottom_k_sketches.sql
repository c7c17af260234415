-- query: per_zone_kmv_sketches
-- query: streaming_zone_sketch_upsert
WITH zplates AS (SELECT c.zone, r.plate AS key FROM camera_reads r LEFT JOIN cameras c ON r.camera_id = c.camera_id),
kmv_keys AS (SELECT DISTINCT zone, key FROM zplates),
kmv_hashed AS (SELECT DISTINCT zone, t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT zone, trial, h, row_number() OVER (PARTITION BY zone, trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT zone, trial, h FROM kmv_ranked WHERE rn <= 256)
SELECT zone, 42 AS seed, 256 AS k, 5 AS trials, trial::INTEGER AS trial, h FROM kmv
