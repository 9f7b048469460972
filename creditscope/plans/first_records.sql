SELECT (row_number() OVER ())::int AS position, *
FROM (SELECT * FROM bank_marketing ORDER BY ALL NULLS FIRST LIMIT 5)
