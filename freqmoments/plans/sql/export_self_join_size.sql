-- query: csv_exact_f2_job
WITH lines AS (SELECT line FROM ticket_lines WHERE line <> ''),
keys AS (SELECT nullif(CASE WHEN starts_with(line, '"') THEN substr(line, 2, strpos(substr(line, 2), '"') - 1) ELSE split_part(line, ',', 1) END, '') AS key FROM lines)
SELECT coalesce(CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)), 0::DECIMAL(38,0)) AS f2 FROM (SELECT key, count(*) AS freq FROM keys GROUP BY key)
