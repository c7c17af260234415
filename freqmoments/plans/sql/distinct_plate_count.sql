-- query: exact_f0
SELECT count(*)::BIGINT AS f0 FROM (SELECT DISTINCT plate FROM camera_reads)
