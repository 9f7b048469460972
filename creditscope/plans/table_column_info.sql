-- Type, non-null count and row count of each column of the first extract.
SELECT 1 AS position, 'id' AS column_name, 'bigint' AS data_type, CAST(count(id) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 2 AS position, 'age' AS column_name, 'int' AS data_type, CAST(count(age) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 3 AS position, 'job' AS column_name, 'string' AS data_type, CAST(count(job) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 4 AS position, 'marital' AS column_name, 'string' AS data_type, CAST(count(marital) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 5 AS position, 'education' AS column_name, 'string' AS data_type, CAST(count(education) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 6 AS position, 'default' AS column_name, 'string' AS data_type, CAST(count("default") AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 7 AS position, 'balance' AS column_name, 'int' AS data_type, CAST(count(balance) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 8 AS position, 'housing' AS column_name, 'string' AS data_type, CAST(count(housing) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 9 AS position, 'loan' AS column_name, 'string' AS data_type, CAST(count(loan) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 10 AS position, 'contact' AS column_name, 'string' AS data_type, CAST(count(contact) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 11 AS position, 'day' AS column_name, 'int' AS data_type, CAST(count(day) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 12 AS position, 'month' AS column_name, 'string' AS data_type, CAST(count(month) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 13 AS position, 'duration' AS column_name, 'int' AS data_type, CAST(count(duration) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 14 AS position, 'campaign' AS column_name, 'int' AS data_type, CAST(count(campaign) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 15 AS position, 'pdays' AS column_name, 'int' AS data_type, CAST(count(pdays) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 16 AS position, 'previous' AS column_name, 'int' AS data_type, CAST(count(previous) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 17 AS position, 'poutcome' AS column_name, 'string' AS data_type, CAST(count(poutcome) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
UNION ALL
SELECT 18 AS position, 'deposit' AS column_name, 'string' AS data_type, CAST(count(deposit) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM bank_marketing
