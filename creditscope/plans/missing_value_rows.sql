-- Every null, and every blank text value, of the second extract.
SELECT id, 'id' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE id IS NULL
UNION ALL
SELECT id, 'age' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE age IS NULL
UNION ALL
SELECT id, 'job' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE job IS NULL
UNION ALL
SELECT id, 'job' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE job = ''
UNION ALL
SELECT id, 'marital' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE marital IS NULL
UNION ALL
SELECT id, 'marital' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE marital = ''
UNION ALL
SELECT id, 'education' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE education IS NULL
UNION ALL
SELECT id, 'education' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE education = ''
UNION ALL
SELECT id, 'default' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE "default" IS NULL
UNION ALL
SELECT id, 'default' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE "default" = ''
UNION ALL
SELECT id, 'balance' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE balance IS NULL
UNION ALL
SELECT id, 'housing' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE housing IS NULL
UNION ALL
SELECT id, 'housing' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE housing = ''
UNION ALL
SELECT id, 'loan' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE loan IS NULL
UNION ALL
SELECT id, 'loan' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE loan = ''
UNION ALL
SELECT id, 'contact' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE contact IS NULL
UNION ALL
SELECT id, 'contact' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE contact = ''
UNION ALL
SELECT id, 'day' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE day IS NULL
UNION ALL
SELECT id, 'month' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE month IS NULL
UNION ALL
SELECT id, 'month' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE month = ''
UNION ALL
SELECT id, 'duration' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE duration IS NULL
UNION ALL
SELECT id, 'campaign' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE campaign IS NULL
UNION ALL
SELECT id, 'pdays' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE pdays IS NULL
UNION ALL
SELECT id, 'previous' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE previous IS NULL
UNION ALL
SELECT id, 'poutcome' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE poutcome IS NULL
UNION ALL
SELECT id, 'poutcome' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE poutcome = ''
UNION ALL
SELECT id, 'deposit' AS column_name, 'null' AS kind FROM bank_marketing_v2 WHERE deposit IS NULL
UNION ALL
SELECT id, 'deposit' AS column_name, 'blank' AS kind FROM bank_marketing_v2 WHERE deposit = ''
