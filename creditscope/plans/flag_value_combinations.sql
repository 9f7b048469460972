-- Raw combinations of the four flag columns of the third extract.
SELECT "default", housing, loan, deposit, CAST(count(*) AS BIGINT) AS rows
FROM bank_marketing_v3 GROUP BY "default", housing, loan, deposit
