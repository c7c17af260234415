-- query: frequency_of_frequencies
SELECT freq::BIGINT AS freq, count(*)::BIGINT AS plates FROM (SELECT plate, count(*) AS freq FROM camera_reads GROUP BY plate) GROUP BY freq
