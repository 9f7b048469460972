-- Default rate per 100-wide bin over (-1700, 500] of the third extract, scanned from high to low balance.
WITH r AS (
  SELECT balance, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default FROM bank_marketing_v3 WHERE balance IS NOT NULL
), e AS (SELECT k AS bin, -1700 + 100 * k AS lo, -1600 + 100 * k AS hi FROM range(22) t(k)),
c AS (
  SELECT e.bin, e.lo, e.hi, count(r.balance) AS clients, coalesce(sum(r.is_default), 0) AS defaulters
  FROM e LEFT JOIN r ON r.balance > e.lo AND r.balance <= e.hi GROUP BY e.bin, e.lo, e.hi
), s AS (
  SELECT *, 22 - bin AS scan_order, 100.0 * defaulters / nullif(clients, 0) AS default_rate FROM c
), f AS (
  SELECT *, last_value(default_rate IGNORE NULLS) OVER (ORDER BY scan_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM s
), p AS (SELECT *, lag(filled) OVER (ORDER BY scan_order) AS prev FROM f)
SELECT CAST(bin AS INTEGER) AS bin, CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi, CAST(scan_order AS INTEGER) AS scan_order,
       CAST(clients AS BIGINT) AS clients, CAST(defaulters AS BIGINT) AS defaulters, default_rate,
       CASE WHEN prev IS NULL OR filled IS NULL THEN 0.0 WHEN prev = 0 AND filled = 0 THEN 0.0 WHEN prev = 0 THEN NULL
            ELSE 100.0 * (filled - prev) / prev END AS pct_change
FROM p
