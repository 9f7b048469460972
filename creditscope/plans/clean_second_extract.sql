-- Second cleaning recipe: copies removed, four fills in order, then the flags as 0/1.
WITH s0 AS (
  SELECT id, age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit FROM (SELECT *, row_number() OVER (PARTITION BY age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit ORDER BY id NULLS LAST) AS rk FROM bank_marketing_v2) WHERE rk = 1
),
d1 AS (
  SELECT s0.job AS k0, s0.marital AS k1, CAST(floor(quantile_cont(s0.age, 0.5)) AS INTEGER) AS v FROM s0 WHERE s0.age IS NOT NULL AND s0.job IS NOT NULL AND s0.marital IS NOT NULL GROUP BY ALL
),
s1 AS (
  SELECT s0.* REPLACE (coalesce(s0.age, d1.v) AS age),
         s0.age IS NULL AND d1.v IS NOT NULL AS filled1
  FROM s0 LEFT JOIN d1 ON s0.job = d1.k0 AND s0.marital = d1.k1
),
c2 AS (
  SELECT s1.job AS k0, s1.marital AS v, count(*) AS n FROM s1 WHERE s1.marital IS NOT NULL AND s1.job IS NOT NULL GROUP BY ALL
), d2 AS (
  SELECT k0, v FROM (SELECT *, row_number() OVER (PARTITION BY k0 ORDER BY n DESC, v) AS rk FROM c2) WHERE rk = 1
),
s2 AS (
  SELECT s1.* REPLACE (coalesce(s1.marital, d2.v) AS marital),
         s1.marital IS NULL AND d2.v IS NOT NULL AS filled2
  FROM s1 LEFT JOIN d2 ON s1.job = d2.k0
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
),
c4 AS (
  SELECT lower(trim(CAST(s3.age AS VARCHAR))) AS k0, lower(trim(CAST(s3.job AS VARCHAR))) AS k1, lower(trim(CAST(s3.education AS VARCHAR))) AS k2, lower(trim(CAST(s3.marital AS VARCHAR))) AS k3, s3.housing AS v, count(*) AS n FROM s3 WHERE s3.housing IS NOT NULL AND lower(trim(CAST(s3.age AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s3.job AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s3.education AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s3.marital AS VARCHAR))) IS NOT NULL GROUP BY ALL
), d4 AS (
  SELECT k0, k1, k2, k3, v FROM (SELECT *, row_number() OVER (PARTITION BY k0, k1, k2, k3 ORDER BY n DESC, v) AS rk FROM c4) WHERE rk = 1
),
s4 AS (
  SELECT s3.* REPLACE (coalesce(s3.housing, d4.v) AS housing),
         s3.housing IS NULL AND d4.v IS NOT NULL AS filled4
  FROM s3 LEFT JOIN d4 ON lower(trim(CAST(s3.age AS VARCHAR))) = d4.k0 AND lower(trim(CAST(s3.job AS VARCHAR))) = d4.k1 AND lower(trim(CAST(s3.education AS VARCHAR))) = d4.k2 AND lower(trim(CAST(s3.marital AS VARCHAR))) = d4.k3
)
SELECT id, age, job, marital, education, CAST(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS "default", balance, CAST(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS housing, CAST(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS loan, contact, day, month, duration, campaign, pdays, previous, poutcome, CAST(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS deposit FROM s4
