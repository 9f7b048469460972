-- Finance columns of the first extract with the four flags as 0/1.
SELECT id, age, job, marital, education, CAST(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS "default", balance,
       CAST(CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS housing, CAST(CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS loan,
       CAST(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS deposit
FROM bank_marketing
