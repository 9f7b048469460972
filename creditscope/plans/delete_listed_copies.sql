-- The second extract minus every row whose id is listed as a copy.
WITH r AS (
  SELECT id, row_number() OVER (PARTITION BY age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit ORDER BY id NULLS LAST) AS rk FROM bank_marketing_v2
), listed AS (SELECT DISTINCT id FROM r WHERE rk > 1 AND id IS NOT NULL)
SELECT t.* FROM bank_marketing_v2 t WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM listed)
