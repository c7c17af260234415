-- query: kmv_sketch
WITH plates AS (SELECT plate AS key FROM camera_reads),
kmv_keys AS (SELECT DISTINCT key FROM plates),
kmv_hashed AS (SELECT DISTINCT t.trial, ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT AS h FROM kmv_keys, range(5) t(trial)),
kmv_ranked AS (SELECT trial, h, row_number() OVER (PARTITION BY trial ORDER BY h) AS rn FROM kmv_hashed),
kmv AS (SELECT trial, h FROM kmv_ranked WHERE rn <= 1024)
SELECT 42 AS seed, 1024 AS k, 5 AS trials, trial::INTEGER AS trial, h FROM kmv
