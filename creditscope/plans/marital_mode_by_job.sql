-- Most frequent marital per job of the first extract, ties to the lowest value.
WITH c AS (
  SELECT job, marital, count(*) AS n FROM bank_marketing
  WHERE job IS NOT NULL AND marital IS NOT NULL GROUP BY job, marital
), r AS (
  SELECT *, row_number() OVER (PARTITION BY job ORDER BY n DESC, marital) AS rk,
         sum(n) OVER (PARTITION BY job) AS donors FROM c
)
SELECT job, marital AS top_marital, CAST(n AS BIGINT) AS votes, CAST(donors AS BIGINT) AS donors FROM r WHERE rk = 1
