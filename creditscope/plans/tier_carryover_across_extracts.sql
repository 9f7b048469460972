-- Tiers cut at the first extract's quartiles and fences, counted in all three extracts.
WITH r AS (
  SELECT 'bank_marketing' AS extract, balance, "default" AS d FROM bank_marketing UNION ALL
  SELECT 'bank_marketing_v2', balance, "default" FROM bank_marketing_v2 UNION ALL
  SELECT 'bank_marketing_v3', balance, "default" FROM bank_marketing_v3
), q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3 FROM bank_marketing
), t AS (
  SELECT extract, CASE WHEN lower(trim(d)) = 'yes' THEN 1 ELSE 0 END AS y,
         CASE WHEN balance < q1 - 1.5 * (q3 - q1) THEN 1 WHEN balance < q1 THEN 2 WHEN balance < q2 THEN 3
              WHEN balance < q3 THEN 4 WHEN balance < q3 + 1.5 * (q3 - q1) THEN 5 ELSE 6 END AS k
  FROM r, q WHERE balance IS NOT NULL
), g AS (SELECT e.extract, k.k FROM (SELECT DISTINCT extract FROM r) e, range(1, 7) k(k))
SELECT g.extract, (['very_low','low','mid_low','mid_high','high','very_high'])[g.k] AS tier, CAST(g.k AS INTEGER) AS tier_order,
       CAST(count(t.k) AS BIGINT) AS clients, 100.0 * count(t.k) / sum(count(t.k)) OVER (PARTITION BY g.extract) AS client_share,
       CAST(coalesce(sum(t.y), 0) AS BIGINT) AS defaulters, CASE WHEN count(t.k) > 0 THEN 100.0 * sum(t.y) / count(t.k) END AS default_rate
FROM g LEFT JOIN t ON t.extract = g.extract AND t.k = g.k GROUP BY g.extract, g.k
