-- query: key_frequencies
-- query: frequency_vector_upsert
SELECT plate, count(*)::BIGINT AS freq FROM camera_reads GROUP BY plate
