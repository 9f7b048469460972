-- Floored median age per job and marital of the second extract.
SELECT job, marital, CAST(count(*) AS BIGINT) AS donors, CAST(floor(quantile_cont(age, 0.5)) AS INTEGER) AS median_age
FROM bank_marketing_v2 WHERE job IS NOT NULL AND marital IS NOT NULL AND age IS NOT NULL
GROUP BY job, marital
