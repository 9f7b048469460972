-- The same counts over the whole third extract at once.
SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'age' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'job' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE job IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE job = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE job <> trim(job)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'marital' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE marital IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE marital = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE marital <> trim(marital)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'education' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE education IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE education = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE education <> trim(education)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'default' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "default" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "default" = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE "default" <> trim("default")) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'balance' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE balance IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'housing' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE housing IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE housing = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE housing <> trim(housing)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'loan' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE loan IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE loan = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE loan <> trim(loan)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'contact' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE contact IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE contact = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE contact <> trim(contact)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'day' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'month' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE month = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE month <> trim(month)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'duration' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'campaign' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE campaign IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'pdays' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE pdays IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'previous' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE previous IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(0 AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'poutcome' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE poutcome IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE poutcome = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE poutcome <> trim(poutcome)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
UNION ALL
SELECT 'deposit' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE deposit IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE deposit = '') AS BIGINT) AS blank_count, CAST(count(*) FILTER (WHERE deposit <> trim(deposit)) AS BIGINT) AS untrimmed_count FROM bank_marketing_v3
