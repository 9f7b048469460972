-- Combinations of age band, education and job of first-extract customers holding two or more products.
WITH m AS (
  SELECT CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40' WHEN age > 40 AND age <= 50 THEN '41-50'
              WHEN age > 50 AND age <= 60 THEN '51-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS age_band, education, job
  FROM bank_marketing
  WHERE (CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) + (CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END)
        + (CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END) >= 2
)
SELECT age_band, education, job, CAST(count(*) AS BIGINT) AS clients, 100.0 * count(*) / sum(count(*)) OVER () AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM m WHERE age_band IS NOT NULL AND education IS NOT NULL AND job IS NOT NULL GROUP BY age_band, education, job
