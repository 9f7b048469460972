-- One row per group of equal non-key columns of the second extract, with the lowest id.
SELECT id, age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit FROM (
  SELECT *, row_number() OVER (PARTITION BY age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, deposit ORDER BY id NULLS LAST) AS rk FROM bank_marketing_v2
) WHERE rk = 1
