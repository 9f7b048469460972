-- Uptake of deposit, mortgage and loan per level of four dimensions of the first extract.
SELECT 'age_band' AS dimension, CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS level, 'deposit' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'age_band' AS dimension, CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS level, 'housing' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'age_band' AS dimension, CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS level, 'loan' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
       WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'job' AS dimension, job AS level, 'deposit' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (job) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'job' AS dimension, job AS level, 'housing' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (job) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'job' AS dimension, job AS level, 'loan' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (job) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'marital' AS dimension, marital AS level, 'deposit' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (marital) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'marital' AS dimension, marital AS level, 'housing' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (marital) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'marital' AS dimension, marital AS level, 'loan' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (marital) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'education' AS dimension, education AS level, 'deposit' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (education) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'education' AS dimension, education AS level, 'housing' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (education) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'education' AS dimension, education AS level, 'loan' AS product, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers, 100.0 * sum(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate FROM bank_marketing WHERE (education) IS NOT NULL GROUP BY 2
