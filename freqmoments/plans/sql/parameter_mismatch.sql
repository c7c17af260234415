-- query: merged_sketch_parameter_check
SELECT * FROM (VALUES ('kmv', false, 'k'), ('tidemark', false, 'seed'), ('tow', false, 'width')) t(kind, merged, reason)
