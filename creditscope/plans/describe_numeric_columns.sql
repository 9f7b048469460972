-- Summary statistics of the numeric columns of the first extract.
SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS count, avg(age) AS mean, stddev_samp(age) AS std, CAST(min(age) AS DOUBLE) AS min, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, CAST(max(age) AS DOUBLE) AS max FROM bank_marketing
UNION ALL
SELECT 'balance' AS column_name, CAST(count(balance) AS BIGINT) AS count, avg(balance) AS mean, stddev_samp(balance) AS std, CAST(min(balance) AS DOUBLE) AS min, quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS median, quantile_cont(balance, 0.75) AS q3, CAST(max(balance) AS DOUBLE) AS max FROM bank_marketing
UNION ALL
SELECT 'day' AS column_name, CAST(count(day) AS BIGINT) AS count, avg(day) AS mean, stddev_samp(day) AS std, CAST(min(day) AS DOUBLE) AS min, quantile_cont(day, 0.25) AS q1, quantile_cont(day, 0.5) AS median, quantile_cont(day, 0.75) AS q3, CAST(max(day) AS DOUBLE) AS max FROM bank_marketing
UNION ALL
SELECT 'duration' AS column_name, CAST(count(duration) AS BIGINT) AS count, avg(duration) AS mean, stddev_samp(duration) AS std, CAST(min(duration) AS DOUBLE) AS min, quantile_cont(duration, 0.25) AS q1, quantile_cont(duration, 0.5) AS median, quantile_cont(duration, 0.75) AS q3, CAST(max(duration) AS DOUBLE) AS max FROM bank_marketing
UNION ALL
SELECT 'campaign' AS column_name, CAST(count(campaign) AS BIGINT) AS count, avg(campaign) AS mean, stddev_samp(campaign) AS std, CAST(min(campaign) AS DOUBLE) AS min, quantile_cont(campaign, 0.25) AS q1, quantile_cont(campaign, 0.5) AS median, quantile_cont(campaign, 0.75) AS q3, CAST(max(campaign) AS DOUBLE) AS max FROM bank_marketing
UNION ALL
SELECT 'pdays' AS column_name, CAST(count(pdays) AS BIGINT) AS count, avg(pdays) AS mean, stddev_samp(pdays) AS std, CAST(min(pdays) AS DOUBLE) AS min, quantile_cont(pdays, 0.25) AS q1, quantile_cont(pdays, 0.5) AS median, quantile_cont(pdays, 0.75) AS q3, CAST(max(pdays) AS DOUBLE) AS max FROM bank_marketing
UNION ALL
SELECT 'previous' AS column_name, CAST(count(previous) AS BIGINT) AS count, avg(previous) AS mean, stddev_samp(previous) AS std, CAST(min(previous) AS DOUBLE) AS min, quantile_cont(previous, 0.25) AS q1, quantile_cont(previous, 0.5) AS median, quantile_cont(previous, 0.75) AS q3, CAST(max(previous) AS DOUBLE) AS max FROM bank_marketing
