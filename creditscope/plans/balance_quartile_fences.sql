-- Balance quartiles, IQR and 1.5 IQR fences of the first extract.
SELECT CAST(count(balance) AS BIGINT) AS n, quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2,
       quantile_cont(balance, 0.75) AS q3, quantile_cont(balance, 0.75) - quantile_cont(balance, 0.25) AS iqr,
       quantile_cont(balance, 0.25) - 1.5 * (quantile_cont(balance, 0.75) - quantile_cont(balance, 0.25)) AS lower_fence,
       quantile_cont(balance, 0.75) + 1.5 * (quantile_cont(balance, 0.75) - quantile_cont(balance, 0.25)) AS upper_fence
FROM bank_marketing
