-- Demographics of first-extract customers holding two or more of deposit, mortgage and loan.
WITH m AS (SELECT * FROM bank_marketing WHERE CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END + CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END + CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END >= 2)
SELECT 'age_band' AS dimension, CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS level, CAST(count(*) AS BIGINT) AS clients, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM m WHERE (CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'job' AS dimension, job AS level, CAST(count(*) AS BIGINT) AS clients, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM m WHERE (job) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'marital' AS dimension, marital AS level, CAST(count(*) AS BIGINT) AS clients, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM m WHERE (marital) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'education' AS dimension, education AS level, CAST(count(*) AS BIGINT) AS clients, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM m WHERE (education) IS NOT NULL GROUP BY 2
