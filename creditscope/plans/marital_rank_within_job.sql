-- Marital counts ranked within each job of the first extract.
WITH c AS (
  SELECT job, marital, count(*) AS n FROM bank_marketing
  WHERE job IS NOT NULL AND marital IS NOT NULL GROUP BY job, marital
)
SELECT job, marital, CAST(n AS BIGINT) AS rows,
       CAST(row_number() OVER (PARTITION BY job ORDER BY n DESC, marital) AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY job) AS INTEGER) AS values_in_job
FROM c
