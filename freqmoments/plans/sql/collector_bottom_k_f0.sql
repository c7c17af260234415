-- query: collector_kmv_f0
WITH kv AS (SELECT DISTINCT * FROM kmv_states),
kt AS (SELECT site_id, batch_id, sent_at, trial, count(*) AS n,
    bool_or(seed IS DISTINCT FROM 42 OR k IS DISTINCT FROM 1024 OR trials IS DISTINCT FROM 5) AS p,
    bool_or(h IS NULL OR h < 0 OR h > 1152921504606846975 OR trial IS NULL OR trial < 0 OR trial > trials - 1) AS v,
    max(k) AS kk FROM kv GROUP BY site_id, batch_id, sent_at, trial),
kver AS (SELECT 'kmv' AS kind, site_id, batch_id, sent_at, sum(n) AS state_rows, bool_or(p) AS p, bool_or(v) AS v, bool_or(n > kk) AS c
    FROM kt GROUP BY site_id, batch_id, sent_at),
tv AS (SELECT DISTINCT * FROM tidemark_states),
tver AS (SELECT 'tidemark' AS kind, site_id, batch_id, sent_at, count(*) AS state_rows,
    bool_or(seed IS DISTINCT FROM 42 OR trials IS DISTINCT FROM 10) AS p,
    bool_or(z IS NULL OR z < 0 OR z > 60 OR trial IS NULL OR trial < 0 OR trial > trials - 1) AS v,
    count(DISTINCT trial) <> max(trials) OR count(*) <> max(trials) AS c
    FROM tv GROUP BY site_id, batch_id, sent_at),
wv AS (SELECT DISTINCT * FROM tow_states),
wver AS (SELECT 'tow' AS kind, site_id, batch_id, sent_at, count(*) AS state_rows,
    bool_or(seed IS DISTINCT FROM 42 OR width IS DISTINCT FROM 60 OR depth IS DISTINCT FROM 5) AS p,
    bool_or(cell IS NULL OR cell < 0 OR cell > width * depth - 1 OR z IS NULL) AS v,
    count(DISTINCT cell) <> max(width * depth) OR count(*) <> max(width * depth) AS c
    FROM wv GROUP BY site_id, batch_id, sent_at),
ver AS (SELECT kind, site_id, batch_id, sent_at, state_rows::BIGINT AS state_rows,
    CASE WHEN p THEN 'parameters' WHEN v THEN 'value' WHEN c THEN 'count' END AS reason
    FROM (SELECT * FROM kver UNION ALL SELECT * FROM tver UNION ALL SELECT * FROM wver)),
report AS (SELECT kind, site_id, batch_id, sent_at, state_rows, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason FROM ver),
latest AS (SELECT * FROM report QUALIFY row_number() OVER (PARTITION BY kind, site_id, batch_id ORDER BY sent_at DESC) = 1),
counted AS (SELECT kind, site_id, batch_id, sent_at FROM latest WHERE status = 'valid'),
ck AS (SELECT kv.* FROM kv SEMI JOIN counted c ON c.kind = 'kmv' AND kv.site_id = c.site_id AND kv.batch_id = c.batch_id AND kv.sent_at = c.sent_at),
ct AS (SELECT tv.* FROM tv SEMI JOIN counted c ON c.kind = 'tidemark' AND tv.site_id = c.site_id AND tv.batch_id = c.batch_id AND tv.sent_at = c.sent_at),
cw AS (SELECT wv.* FROM wv SEMI JOIN counted c ON c.kind = 'tow' AND wv.site_id = c.site_id AND wv.batch_id = c.batch_id AND wv.sent_at = c.sent_at),
mk_d AS (SELECT DISTINCT trial, h FROM ck),
mk AS (SELECT trial, h FROM mk_d QUALIFY row_number() OVER (PARTITION BY trial ORDER BY h) <= 1024),
kmv_est_trials AS (SELECT trial, count(*) AS retained,
    CASE WHEN count(*) < 1024 THEN count(*)::DOUBLE ELSE 1024::DOUBLE / ((max(h) + 1)::DOUBLE / 1152921504606846976::DOUBLE) END AS estimate
  FROM mk GROUP BY trial),
kmv_est AS (SELECT coalesce((CASE WHEN len(list_sort(list(estimate))) = 0 THEN NULL WHEN len(list_sort(list(estimate))) % 2 = 1 THEN list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1] ELSE (list_sort(list(estimate))[len(list_sort(list(estimate))) // 2] + list_sort(list(estimate))[len(list_sort(list(estimate))) // 2 + 1]) / 2 END), 0.0) AS f0_estimate FROM kmv_est_trials )
SELECT (SELECT count(*) FROM counted WHERE kind = 'kmv')::BIGINT AS shipments, f0_estimate FROM kmv_est
