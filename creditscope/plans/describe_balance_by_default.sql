-- Balance summary statistics of defaulters and non-defaulters of the third extract.
SELECT CAST(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS is_default, CAST(count(*) AS BIGINT) AS count, avg(balance) AS mean,
       stddev_samp(balance) AS std, CAST(min(balance) AS INTEGER) AS min, quantile_cont(balance, 0.25) AS q1,
       quantile_cont(balance, 0.5) AS median, quantile_cont(balance, 0.75) AS q3, CAST(max(balance) AS INTEGER) AS max
FROM bank_marketing_v3 WHERE balance IS NOT NULL GROUP BY 1
