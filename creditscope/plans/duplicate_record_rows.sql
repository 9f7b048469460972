-- Rows after the first (by id, nulls last) in each group of equal non-key columns of the second extract.
WITH r AS (
  SELECT id, row_number() OVER (PARTITION BY age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit ORDER BY id NULLS LAST) AS rk,
         first_value(id) OVER (PARTITION BY age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit ORDER BY id NULLS LAST) AS kept_id
  FROM bank_marketing_v2
)
SELECT id, kept_id FROM r WHERE rk > 1
