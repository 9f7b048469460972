WITH clients AS (
  SELECT lower(trim(job)) AS job, lower(trim(education)) AS education, coalesce(lower(trim(deposit)) = 'yes', false)::int AS took
  FROM bank_marketing
), parts AS (
  SELECT 'job_education' AS level, job, education, count(*) AS clients, sum(took)::bigint AS takers FROM clients GROUP BY ALL
  UNION ALL SELECT 'job', job, NULL, count(*), sum(took)::bigint FROM clients GROUP BY job
  UNION ALL SELECT 'education', NULL, education, count(*), sum(took)::bigint FROM clients GROUP BY education
  UNION ALL SELECT 'total', NULL, NULL, count(*), sum(took)::bigint FROM clients
)
SELECT *, 100.0 * takers / clients AS rate FROM parts
