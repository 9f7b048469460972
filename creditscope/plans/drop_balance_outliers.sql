-- Third-extract rows within the balance fences, fences included.
WITH q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3
  FROM bank_marketing_v3 WHERE balance IS NOT NULL
), f AS (SELECT q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT t.* FROM bank_marketing_v3 t, f WHERE t.balance BETWEEN lo AND hi
