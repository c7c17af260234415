-- query: csv_exact_f0_job
WITH lines AS (SELECT line FROM ticket_lines WHERE line <> ''),
keys AS (SELECT nullif(CASE WHEN starts_with(line, '"') THEN substr(line, 2, strpos(substr(line, 2), '"') - 1) ELSE split_part(line, ',', 1) END, '') AS key FROM lines)
SELECT count(*)::BIGINT AS f0 FROM (SELECT DISTINCT key FROM keys)
