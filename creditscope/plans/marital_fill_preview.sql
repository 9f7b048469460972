-- Rows of the third extract with null marital and the mode of marital in their job.
WITH c AS (
  SELECT job, marital, count(*) AS n FROM bank_marketing_v3
  WHERE job IS NOT NULL AND marital IS NOT NULL GROUP BY job, marital
), m AS (
  SELECT job, marital FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY n DESC, marital) AS rk FROM c) WHERE rk = 1
)
SELECT t.id, t.job, m.marital AS proposed_marital
FROM bank_marketing_v3 t LEFT JOIN m ON t.job = m.job
WHERE t.marital IS NULL
