-- query: weekly_plate_cohorts
WITH seen AS (SELECT DISTINCT plate, date_trunc('week', read_at)::DATE AS read_week FROM camera_reads WHERE read_at IS NOT NULL),
cohorts AS (SELECT plate, min(read_week) AS cohort_week FROM seen GROUP BY plate),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, s.read_week, count(*)::BIGINT AS plates, count(*)::DOUBLE / any_value(z.size) AS retention
FROM seen s JOIN cohorts c ON s.plate IS NOT DISTINCT FROM c.plate JOIN sizes z ON z.cohort_week = c.cohort_week
GROUP BY c.cohort_week, s.read_week
