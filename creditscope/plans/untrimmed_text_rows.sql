-- Text values of the third extract with leading or trailing spaces.
SELECT id, 'job' AS column_name, job AS value, trim(job) AS trimmed FROM bank_marketing_v3 WHERE job <> trim(job)
UNION ALL
SELECT id, 'marital' AS column_name, marital AS value, trim(marital) AS trimmed FROM bank_marketing_v3 WHERE marital <> trim(marital)
UNION ALL
SELECT id, 'education' AS column_name, education AS value, trim(education) AS trimmed FROM bank_marketing_v3 WHERE education <> trim(education)
UNION ALL
SELECT id, 'default' AS column_name, "default" AS value, trim("default") AS trimmed FROM bank_marketing_v3 WHERE "default" <> trim("default")
UNION ALL
SELECT id, 'housing' AS column_name, housing AS value, trim(housing) AS trimmed FROM bank_marketing_v3 WHERE housing <> trim(housing)
UNION ALL
SELECT id, 'loan' AS column_name, loan AS value, trim(loan) AS trimmed FROM bank_marketing_v3 WHERE loan <> trim(loan)
UNION ALL
SELECT id, 'contact' AS column_name, contact AS value, trim(contact) AS trimmed FROM bank_marketing_v3 WHERE contact <> trim(contact)
UNION ALL
SELECT id, 'month' AS column_name, month AS value, trim(month) AS trimmed FROM bank_marketing_v3 WHERE month <> trim(month)
UNION ALL
SELECT id, 'poutcome' AS column_name, poutcome AS value, trim(poutcome) AS trimmed FROM bank_marketing_v3 WHERE poutcome <> trim(poutcome)
UNION ALL
SELECT id, 'deposit' AS column_name, deposit AS value, trim(deposit) AS trimmed FROM bank_marketing_v3 WHERE deposit <> trim(deposit)
