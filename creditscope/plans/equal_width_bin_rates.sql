-- Default rate in 15 equal-width right-closed balance bins of the first extract.
WITH r AS (
  SELECT balance AS x, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default FROM bank_marketing WHERE balance IS NOT NULL
), ab AS (SELECT CAST(min(x) AS DOUBLE) AS a, CAST(max(x) AS DOUBLE) AS b FROM r),
e AS (
  SELECT k AS bin,
         CASE WHEN k = 0 THEN a - (b - a) * 0.001 ELSE a + (b - a) * k / 15 END AS lo,
         a + (b - a) * (k + 1) / 15 AS hi
  FROM ab, range(15) t(k)
), j AS (SELECT e.bin, r.is_default FROM e JOIN r ON r.x > e.lo AND r.x <= e.hi)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi, CAST(count(j.bin) AS BIGINT) AS clients,
       CAST(coalesce(sum(j.is_default), 0) AS BIGINT) AS defaulters,
       100.0 * sum(j.is_default) / nullif(count(j.bin), 0) AS default_rate
FROM e LEFT JOIN j ON e.bin = j.bin GROUP BY e.bin, e.lo, e.hi
