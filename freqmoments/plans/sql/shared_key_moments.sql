-- query: shared_key_moments
WITH src AS (SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, CAST(l_orderkey AS VARCHAR) AS key FROM lineitem UNION ALL SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, CAST(l_partkey AS VARCHAR) AS key FROM lineitem UNION ALL SELECT 'orders' AS table_name, 'o_custkey' AS column_name, CAST(o_custkey AS VARCHAR) AS key FROM orders UNION ALL SELECT 'events' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS key FROM events UNION ALL SELECT 'events' AS table_name, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS key FROM events UNION ALL SELECT 'events' AS table_name, 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS key FROM events UNION ALL SELECT 'documents' AS table_name, 'text' AS column_name, CAST(text AS VARCHAR) AS key FROM documents),
f AS (SELECT table_name, column_name, key, count(*) AS freq FROM src GROUP BY ALL)
SELECT table_name, column_name, sum(freq)::BIGINT AS n, count(*)::BIGINT AS f0, CAST(sum(freq::HUGEINT * freq::HUGEINT) AS DECIMAL(38,0)) AS f2 FROM f GROUP BY table_name, column_name
