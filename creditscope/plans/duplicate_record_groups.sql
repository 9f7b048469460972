-- Combinations of the 17 non-key columns on two or more rows of the second extract.
SELECT age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit, CAST(count(*) AS BIGINT) AS copies, min(id) AS min_id
FROM bank_marketing_v2 GROUP BY age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit HAVING count(*) > 1
