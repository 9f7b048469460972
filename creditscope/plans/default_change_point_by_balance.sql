-- Brute-force single change point of the default flag ordered by balance, default flag and id.
WITH r AS (
  SELECT balance, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS y, id FROM bank_marketing_v3 WHERE balance IS NOT NULL
), o AS (
  SELECT balance, y, row_number() OVER (ORDER BY balance, y, id) AS pos,
         sum(y) OVER (ORDER BY balance, y, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sl
  FROM r
), t AS (SELECT count(*) AS n, sum(y) AS s FROM r),
c AS (
  SELECT pos AS s_idx, sl, (sl - sl * sl / pos) + ((t.s - sl) - (t.s - sl) * (t.s - sl) / (t.n - pos)) AS cost,
         sl / pos AS left_rate, (t.s - sl) / (t.n - pos) AS right_rate
  FROM o, t WHERE pos % 5 = 0 AND pos >= 2 AND pos <= t.n - 2
), b AS (SELECT * FROM c ORDER BY cost, s_idx DESC LIMIT 1)
SELECT CAST(b.s_idx AS BIGINT) AS split_index, CAST(o.balance AS INTEGER) AS balance_after, CAST(b.cost AS DOUBLE) AS cost,
       CAST(b.left_rate AS DOUBLE) AS left_rate, CAST(b.right_rate AS DOUBLE) AS right_rate
FROM b JOIN o ON o.pos = b.s_idx + 1
