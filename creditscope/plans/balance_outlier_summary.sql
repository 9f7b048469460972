-- Count, share and extremes of the first extract's balance outliers.
WITH q AS (
  SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2, quantile_cont(balance, 0.75) AS q3
  FROM bank_marketing WHERE balance IS NOT NULL
), f AS (SELECT q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q), o AS (
  SELECT balance, balance < lo OR balance > hi AS is_out, balance < lo AS is_low, balance > hi AS is_high
  FROM bank_marketing, f WHERE balance IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE is_out) AS BIGINT) AS outliers,
       CAST(count(*) FILTER (WHERE is_low) AS BIGINT) AS low_outliers, CAST(count(*) FILTER (WHERE is_high) AS BIGINT) AS high_outliers,
       100.0 * count(*) FILTER (WHERE is_out) / count(*) AS outlier_share,
       avg(balance) FILTER (WHERE is_out) AS mean_outlier_balance,
       CAST(min(balance) FILTER (WHERE is_out) AS INTEGER) AS min_outlier_balance,
       CAST(max(balance) FILTER (WHERE is_out) AS INTEGER) AS max_outlier_balance
FROM o
