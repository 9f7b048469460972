-- Balance counts in 40 equal left-closed bins (maximum in the last) for each default group.
WITH r AS (
  SELECT balance, CAST(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS is_default FROM bank_marketing WHERE balance IS NOT NULL
), ab AS (SELECT CAST(min(balance) AS DOUBLE) AS a, CAST(max(balance) AS DOUBLE) AS b FROM r),
e AS (SELECT k AS bin, a + (b - a) * k / 40 AS lo, a + (b - a) * (k + 1) / 40 AS hi FROM ab, range(40) t(k)),
g AS (SELECT e.*, d.is_default FROM e, (VALUES (CAST(0 AS TINYINT)), (CAST(1 AS TINYINT))) d(is_default)),
j AS (
  SELECT e.bin, r.is_default FROM e JOIN r ON r.balance >= e.lo AND (r.balance < e.hi OR (e.bin = 39 AND r.balance <= e.hi))
)
SELECT CAST(g.bin AS INTEGER) AS bin, g.is_default, g.lo, g.hi,
       CAST((SELECT count(*) FROM j WHERE j.bin = g.bin AND j.is_default = g.is_default) AS BIGINT) AS clients
FROM g
