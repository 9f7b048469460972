-- Balance z-scores of the first extract.
WITH s AS (SELECT avg(balance) AS m, stddev_samp(balance) AS sd FROM bank_marketing)
SELECT id, balance, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (balance - m) / sd END AS balance_z
FROM bank_marketing, s
