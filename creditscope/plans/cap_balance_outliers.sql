-- First-extract balances clipped to the 1.5 IQR fences.
WITH q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3
  FROM bank_marketing WHERE balance IS NOT NULL
), f AS (SELECT q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT id, balance,
       CASE WHEN balance < lo THEN lo WHEN balance > hi THEN hi ELSE CAST(balance AS DOUBLE) END AS balance_capped,
       coalesce(balance < lo OR balance > hi, false) AS capped
FROM bank_marketing, f
