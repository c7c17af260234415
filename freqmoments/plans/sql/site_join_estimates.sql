-- query: collector_tow_join_estimate
WITH wv AS (SELECT DISTINCT * FROM tow_states),
wver AS (SELECT site_id, batch_id, sent_at, count(*) AS state_rows,
    bool_or(seed IS DISTINCT FROM 42 OR width IS DISTINCT FROM 60 OR depth IS DISTINCT FROM 5) AS p,
    bool_or(cell IS NULL OR cell < 0 OR cell > width * depth - 1 OR z IS NULL) AS v,
    count(DISTINCT cell) <> max(width * depth) OR count(*) <> max(width * depth) AS c
    FROM wv GROUP BY site_id, batch_id, sent_at),
counted AS (SELECT * FROM (SELECT * FROM wver QUALIFY row_number() OVER (PARTITION BY site_id, batch_id ORDER BY sent_at DESC) = 1)
    WHERE NOT coalesce(p OR v OR c, false)),
sites AS (SELECT site_id, cell, sum(z) AS z FROM wv SEMI JOIN counted c ON wv.site_id = c.site_id AND wv.batch_id = c.batch_id AND wv.sent_at = c.sent_at
    GROUP BY site_id, cell),
rows AS (SELECT a.site_id AS site_a, b.site_id AS site_b, a.cell // 60 AS r, sum(a.z::HUGEINT * b.z::HUGEINT)::HUGEINT AS s
    FROM sites a JOIN sites b ON a.cell = b.cell AND a.site_id < b.site_id GROUP BY ALL),
middle AS (SELECT site_a, site_b, list_sort(list(s))[3] AS m FROM rows GROUP BY site_a, site_b)
SELECT site_a, site_b, CAST((m - ((m % 60) + 60) % 60) // 60 AS DECIMAL(38,0)) AS join_estimate FROM middle
