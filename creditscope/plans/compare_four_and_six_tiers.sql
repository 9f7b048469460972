-- Four-tier minus six-tier default rate on the labels both share.
WITH r AS (
  SELECT balance, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default FROM bank_marketing WHERE balance IS NOT NULL
), q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3
  FROM r WHERE balance IS NOT NULL
), f AS (SELECT q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q), t AS (
  SELECT is_default,
         (['low','mid_low','mid_high','high'])[CASE WHEN balance < q1 THEN 1 WHEN balance < q2 THEN 2 WHEN balance < q3 THEN 3 ELSE 4 END] AS t4,
         (['very_low','low','mid_low','mid_high','high','very_high'])[CASE WHEN balance < lo THEN 1 WHEN balance < q1 THEN 2
              WHEN balance < q2 THEN 3 WHEN balance < q3 THEN 4 WHEN balance < hi THEN 5 ELSE 6 END] AS t6
  FROM r, f
), a AS (SELECT t4 AS tier, 100.0 * sum(is_default) / count(*) AS rate4 FROM t GROUP BY t4),
b AS (SELECT t6 AS tier, 100.0 * sum(is_default) / count(*) AS rate6 FROM t GROUP BY t6)
SELECT a.tier, rate4, rate6, rate4 - rate6 AS difference FROM a JOIN b ON a.tier = b.tier
