-- query: exact_plate_overlap
WITH a AS (SELECT DISTINCT plate FROM tickets), b AS (SELECT DISTINCT plate FROM camera_reads),
s AS (SELECT (SELECT count(*) FROM a) AS ta, (SELECT count(*) FROM b) AS tb,
  (SELECT count(*) FROM a JOIN b ON a.plate IS NOT DISTINCT FROM b.plate) AS both_)
SELECT ta::BIGINT AS tickets_f0, tb::BIGINT AS reads_f0, both_::BIGINT AS both, (ta + tb - both_)::BIGINT AS either,
  CASE WHEN ta + tb - both_ = 0 THEN NULL ELSE both_::DOUBLE / (ta + tb - both_) END AS jaccard FROM s
