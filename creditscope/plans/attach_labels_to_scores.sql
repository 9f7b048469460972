-- Scored test rows of the third extract joined to their true labels by id.
WITH r AS (
  SELECT id, balance, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS y, floor(balance / 100) AS b FROM bank_marketing_v3 WHERE balance IS NOT NULL
), s AS (SELECT r.*, avg(y) OVER (PARTITION BY b) AS score FROM r), l AS (SELECT id, CAST(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS TINYINT) AS label FROM bank_marketing_v3 WHERE id IS NOT NULL)
SELECT s.id, s.balance, s.score, l.label FROM s LEFT JOIN l ON s.id = l.id
WHERE coalesce(((s.id % 10) + 10) % 10 IN (0, 1, 2), false)
