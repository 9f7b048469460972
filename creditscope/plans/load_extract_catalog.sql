-- Each extract and the finance view with row and column counts.
SELECT 'bank_marketing' AS source_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count, 18 AS column_count FROM bank_marketing
UNION ALL SELECT 'bank_marketing_v2', 'loaded', count(*), 18 FROM bank_marketing_v2
UNION ALL SELECT 'bank_marketing_v3', 'loaded', count(*), 18 FROM bank_marketing_v3
UNION ALL SELECT 'finance_view', 'loaded', count(*), 10 FROM bank_marketing
