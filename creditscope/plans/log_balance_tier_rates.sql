-- Default rate in six tiers of the shifted log balance of the first extract.
WITH r AS (
  SELECT ln(balance + abs((SELECT min(balance) FROM bank_marketing)) + 1) AS x, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default
  FROM bank_marketing WHERE balance IS NOT NULL
), q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3 FROM r),
t AS (
  SELECT r.*, CASE WHEN x < q1 - 1.5 * (q3 - q1) THEN 1 WHEN x < q1 THEN 2 WHEN x < q2 THEN 3 WHEN x < q3 THEN 4
                   WHEN x < q3 + 1.5 * (q3 - q1) THEN 5 ELSE 6 END AS tier_order FROM r, q
)
SELECT (['very_low','low','mid_low','mid_high','high','very_high'])[tier_order] AS tier, CAST(tier_order AS INTEGER) AS tier_order,
       CAST(count(*) AS BIGINT) AS clients, CAST(sum(is_default) AS BIGINT) AS defaulters,
       100.0 * sum(is_default) / count(*) AS default_rate
FROM t GROUP BY tier_order
