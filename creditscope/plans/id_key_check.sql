-- Repeated ids and the null-id group of the third extract; identical when all their rows agree.
WITH c AS (SELECT id, count(*) AS occ FROM bank_marketing_v3 GROUP BY id),
d AS (SELECT DISTINCT * FROM bank_marketing_v3),
v AS (SELECT id, count(*) AS versions FROM d GROUP BY id)
SELECT c.id, CAST(c.occ AS BIGINT) AS occurrences, v.versions = 1 AS identical
FROM c JOIN v ON c.id IS NOT DISTINCT FROM v.id
WHERE c.occ > 1 OR c.id IS NULL
