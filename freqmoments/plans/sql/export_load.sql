-- query: ticket_export_load
WITH fields AS (SELECT line_no, file_name, regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1) AS f
    FROM ticket_lines WHERE line <> '' AND line <> 'plate,state,issue_date,violation_code'),
parts AS (SELECT line_no, file_name, len(f) AS n, list_transform(f, lambda x: nullif(trim(x, '"'), '')) AS f FROM fields),
checked AS (SELECT *, CASE WHEN n < 4 THEN 'fields'
    WHEN f[3] IS NULL OR NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(f[3] AS DATE) IS NULL THEN 'issue_date'
    WHEN f[4] IS NULL OR NOT regexp_full_match(f[4], '[0-9]{1,9}') THEN 'violation_code' END AS reason FROM parts)
SELECT line_no, file_name, CASE WHEN reason IS NULL THEN f[1] END AS plate, CASE WHEN reason IS NULL THEN f[2] END AS state,
    CASE WHEN reason IS NULL THEN try_cast(f[3] AS DATE) END AS issue_date, CASE WHEN reason IS NULL THEN try_cast(f[4] AS INTEGER) END AS violation_code, reason
FROM checked
