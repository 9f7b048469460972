-- Mean age per job and marital of the third extract and its half-up rounding.
SELECT job, marital, CAST(count(*) AS BIGINT) AS donors, avg(age) AS mean_age, CAST(floor(avg(age) + 0.5) AS INTEGER) AS fill_age
FROM bank_marketing_v3 WHERE job IS NOT NULL AND marital IS NOT NULL AND age IS NOT NULL
GROUP BY job, marital
