-- The backup holds exactly the rows of the third extract.
SELECT * FROM bank_marketing_v3
