-- Classification report of 'balance < -400 predicts default' on the third extract's test rows.
WITH r AS (
  SELECT CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS y, CASE WHEN balance < -400 THEN 1 ELSE 0 END AS p FROM bank_marketing_v3
  WHERE balance IS NOT NULL AND coalesce(((id % 10) + 10) % 10 IN (0, 1, 2), false)
), m AS (
  SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM r
), k AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         tp + fn AS s1, tn + fp AS s0 FROM m
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
         coalesce((tp + tn) / nullif(s0 + s1, 0), 0) AS acc FROM k
)
SELECT '0' AS row_name, CAST(p0 AS DOUBLE) AS precision, CAST(r0 AS DOUBLE) AS recall, CAST(f0 AS DOUBLE) AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, s0 + s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f
