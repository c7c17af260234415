-- query: tidemark_sketch
WITH plates AS (SELECT plate AS key FROM camera_reads),
tm_keys AS (SELECT DISTINCT key FROM plates),
tm AS (SELECT t.trial, max((CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT = 0 THEN 60 ELSE bit_count((('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT & -('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT) - 1) END))::INTEGER AS z FROM tm_keys, range(10) t(trial) GROUP BY t.trial)
SELECT 42 AS seed, 10 AS trials, trial::INTEGER AS trial, z FROM tm
