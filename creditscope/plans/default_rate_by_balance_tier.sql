-- Six balance tiers of the third extract cut at the quartiles and the 1.5 IQR fences.
WITH r AS (
  SELECT balance, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default
  FROM bank_marketing_v3 WHERE balance IS NOT NULL
), q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3 FROM r
), t AS (
  SELECT r.*, CASE WHEN balance < q1 - 1.5 * (q3 - q1) THEN 1 WHEN balance < q1 THEN 2 WHEN balance < q2 THEN 3
                   WHEN balance < q3 THEN 4 WHEN balance < q3 + 1.5 * (q3 - q1) THEN 5 ELSE 6 END AS tier_order
  FROM r, q
)
SELECT (['very_low','low','mid_low','mid_high','high','very_high'])[tier_order] AS tier,
       CAST(tier_order AS INTEGER) AS tier_order, CAST(count(*) AS BIGINT) AS clients,
       CAST(sum(is_default) AS BIGINT) AS defaulters, 100.0 * sum(is_default) / count(*) AS default_rate,
       CAST(min(balance) AS INTEGER) AS min_balance, CAST(max(balance) AS INTEGER) AS max_balance
FROM t GROUP BY tier_order
