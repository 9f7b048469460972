-- First-extract rows strictly outside the balance fences.
WITH q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3
  FROM bank_marketing WHERE balance IS NOT NULL
), f AS (SELECT q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT id, balance, "default", CASE WHEN balance < lo THEN 'low' ELSE 'high' END AS side
FROM bank_marketing, f WHERE balance < lo OR balance > hi
