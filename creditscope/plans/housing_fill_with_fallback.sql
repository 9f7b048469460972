-- Housing filled on normalised keys, then retried on coarser keys.
WITH s0 AS (SELECT * FROM bank_marketing_v3),
c1 AS (
  SELECT lower(trim(CAST(s0.age AS VARCHAR))) AS k0, lower(trim(CAST(s0.job AS VARCHAR))) AS k1, lower(trim(CAST(s0.education AS VARCHAR))) AS k2, lower(trim(CAST(s0.marital AS VARCHAR))) AS k3, s0.housing AS v, count(*) AS n FROM s0 WHERE s0.housing IS NOT NULL AND lower(trim(CAST(s0.age AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s0.job AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s0.education AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s0.marital AS VARCHAR))) IS NOT NULL GROUP BY ALL
), d1 AS (
  SELECT k0, k1, k2, k3, v FROM (SELECT *, row_number() OVER (PARTITION BY k0, k1, k2, k3 ORDER BY n DESC, v) AS rk FROM c1) WHERE rk = 1
),
s1 AS (
  SELECT s0.* REPLACE (coalesce(s0.housing, d1.v) AS housing),
         s0.housing IS NULL AND d1.v IS NOT NULL AS filled1
  FROM s0 LEFT JOIN d1 ON lower(trim(CAST(s0.age AS VARCHAR))) = d1.k0 AND lower(trim(CAST(s0.job AS VARCHAR))) = d1.k1 AND lower(trim(CAST(s0.education AS VARCHAR))) = d1.k2 AND lower(trim(CAST(s0.marital AS VARCHAR))) = d1.k3
),
c2 AS (
  SELECT lower(trim(CAST(s1.age AS VARCHAR))) AS k0, lower(trim(CAST(s1.job AS VARCHAR))) AS k1, lower(trim(CAST(s1.marital AS VARCHAR))) AS k2, s1.housing AS v, count(*) AS n FROM s1 WHERE s1.housing IS NOT NULL AND lower(trim(CAST(s1.age AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s1.job AS VARCHAR))) IS NOT NULL AND lower(trim(CAST(s1.marital AS VARCHAR))) IS NOT NULL GROUP BY ALL
), d2 AS (
  SELECT k0, k1, k2, v FROM (SELECT *, row_number() OVER (PARTITION BY k0, k1, k2 ORDER BY n DESC, v) AS rk FROM c2) WHERE rk = 1
),
s2 AS (
  SELECT s1.* REPLACE (coalesce(s1.housing, d2.v) AS housing),
         s1.housing IS NULL AND d2.v IS NOT NULL AS filled2
  FROM s1 LEFT JOIN d2 ON lower(trim(CAST(s1.age AS VARCHAR))) = d2.k0 AND lower(trim(CAST(s1.job AS VARCHAR))) = d2.k1 AND lower(trim(CAST(s1.marital AS VARCHAR))) = d2.k2
)
SELECT id, housing, CAST(CASE WHEN filled1 THEN 1 WHEN filled2 THEN 2 END AS INTEGER) AS fill_level FROM s2
