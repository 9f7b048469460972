-- First cleaning recipe: marital, age and education filled by group in order, then the four flags as 0/1.
WITH s0 AS (SELECT * FROM bank_marketing),
c1 AS (
  SELECT s0.job AS k0, s0.marital AS v, count(*) AS n FROM s0 WHERE s0.marital IS NOT NULL AND s0.job IS NOT NULL GROUP BY ALL
), d1 AS (
  SELECT k0, v FROM (SELECT *, row_number() OVER (PARTITION BY k0 ORDER BY n DESC, v) AS rk FROM c1) WHERE rk = 1
),
s1 AS (
  SELECT s0.* REPLACE (coalesce(s0.marital, d1.v) AS marital),
         s0.marital IS NULL AND d1.v IS NOT NULL AS filled1
  FROM s0 LEFT JOIN d1 ON s0.job = d1.k0
),
d2 AS (
  SELECT s1.job AS k0, s1.marital AS k1, CAST(floor(quantile_cont(s1.age, 0.5)) AS INTEGER) AS v FROM s1 WHERE s1.age IS NOT NULL AND s1.job IS NOT NULL AND s1.marital IS NOT NULL GROUP BY ALL
),
s2 AS (
  SELECT s1.* REPLACE (coalesce(s1.age, d2.v) AS age),
         s1.age IS NULL AND d2.v IS NOT NULL AS filled2
  FROM s1 LEFT JOIN d2 ON s1.job = d2.k0 AND s1.marital = d2.k1
),
c3 AS (
  SELECT s2.job AS k0, s2.marital AS k1, s2.education AS v, count(*) AS n FROM s2 WHERE s2.education IS NOT NULL AND s2.job IS NOT NULL AND s2.marital IS NOT NULL GROUP BY ALL
), d3 AS (
  SELECT k0, k1, v FROM (SELECT *, row_number() OVER (PARTITION BY k0, k1 ORDER BY n DESC, v) AS rk FROM c3) WHERE rk = 1
),
s3 AS (
  SELECT s2.* REPLACE (coalesce(s2.education, d3.v) AS education),
         s2.education IS NULL AND d3.v IS NOT NULL AS filled3
  FROM s2 LEFT JOIN d3 ON s2.job = d3.k0 AND s2.marital = d3.k1
)
SELECT id, age, job, marital, education, CAST(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS "default", balance, CAST(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS housing, CAST(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS loan, contact, day, month, duration, campaign, pdays, previous, poutcome, CAST(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS deposit FROM s3
