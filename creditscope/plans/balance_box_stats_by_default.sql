-- Box-plot numbers of balance for defaulters and non-defaulters of the third extract.
WITH r AS (SELECT CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS g, balance FROM bank_marketing_v3 WHERE balance IS NOT NULL),
q AS (
  SELECT g, count(*) AS n, quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS median,
         quantile_cont(balance, 0.75) AS q3 FROM r GROUP BY g
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT CAST(f.g AS TINYINT) AS is_default, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       CAST(min(r.balance) FILTER (WHERE r.balance >= f.lo) AS INTEGER) AS whisker_low,
       CAST(max(r.balance) FILTER (WHERE r.balance <= f.hi) AS INTEGER) AS whisker_high,
       CAST(count(*) FILTER (WHERE r.balance < f.lo OR r.balance > f.hi) AS BIGINT) AS outliers
FROM f JOIN r ON r.g = f.g GROUP BY f.g, f.n, f.q1, f.median, f.q3
