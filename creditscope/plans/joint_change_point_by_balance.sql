-- The balance threshold that leaves the least relative squared deviation of four yes/no measures.
WITH r AS (
  SELECT balance, unnest([{'m': 'default', 'v': "default"}, {'m': 'housing', 'v': housing}, {'m': 'loan', 'v': loan}, {'m': 'deposit', 'v': deposit}]) AS p
  FROM bank_marketing_v3 WHERE balance IS NOT NULL
), c AS (
  SELECT balance, p.m AS measure, CAST(count(*) AS DOUBLE) AS n, CAST(count(*) FILTER (lower(trim(p.v)) = 'yes') AS DOUBLE) AS y FROM r GROUP BY 1, 2
), w AS (
  SELECT balance, measure, sum(n) OVER b AS nl, sum(y) OVER b AS yl, sum(n) OVER (PARTITION BY measure) AS n, sum(y) OVER (PARTITION BY measure) AS y
  FROM c WINDOW b AS (PARTITION BY measure ORDER BY balance)
), k AS (
  SELECT *, CASE WHEN y = 0 OR y = n THEN 0 ELSE (yl - yl * yl / nl + (y - yl) - (y - yl) * (y - yl) / (n - nl)) / (y - y * y / n) END AS part
  FROM w WHERE nl < n
), best AS (SELECT balance, sum(part) AS cost FROM k GROUP BY balance ORDER BY round(cost, 12), balance DESC LIMIT 1)
SELECT measure, CAST(balance AS INTEGER) AS threshold, cost, 100 * yl / nl AS rate_below, 100 * (y - yl) / (n - nl) AS rate_above
FROM k JOIN best USING (balance)
