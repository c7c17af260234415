-- query: csv_tidemark_f0_job
WITH lines AS (SELECT line FROM ticket_lines WHERE line <> ''),
keys AS (SELECT nullif(CASE WHEN starts_with(line, '"') THEN substr(line, 2, strpos(substr(line, 2), '"') - 1) ELSE split_part(line, ',', 1) END, '') AS key FROM lines),
tm_keys AS (SELECT DISTINCT key FROM keys),
tm AS (SELECT t.trial, max((CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT = 0 THEN 60 ELSE bit_count((('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT & -('0x' || substr(md5(concat_ws(':', '42', CAST(t.trial AS VARCHAR), key)), 1, 15))::BIGINT) - 1) END))::INTEGER AS z FROM tm_keys, range(10) t(trial) GROUP BY t.trial),
tm_est AS (SELECT coalesce(pow(2.0, list_sort(list(z))[10 // 2 + 1] + 0.5), 0.0) AS f0_estimate FROM tm )
SELECT f0_estimate FROM tm_est
