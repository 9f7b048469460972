-- Defaulters and non-defaulters per balance quartile tier of the first extract.
WITH r AS (
  SELECT balance, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default FROM bank_marketing WHERE balance IS NOT NULL
), q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3
  FROM r WHERE balance IS NOT NULL
), f AS (SELECT q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q), t AS (
  SELECT r.*, CASE WHEN balance < q1 THEN 1 WHEN balance < q2 THEN 2 WHEN balance < q3 THEN 3 ELSE 4 END AS tier_order
  FROM r, f
), c AS (
  SELECT (['low','mid_low','mid_high','high'])[tier_order] AS tier, CAST(tier_order AS INTEGER) AS tier_order,
         CAST(sum(is_default) AS BIGINT) AS defaulters, CAST(count(*) - sum(is_default) AS BIGINT) AS non_defaulters,
         CAST(count(*) AS BIGINT) AS total
  FROM t GROUP BY tier_order
)
SELECT tier, tier_order, defaulters, non_defaulters, total, 100.0 * defaulters / total AS default_rate FROM c
