-- Batch default rate per floor(balance / 100) bin of the third extract.
SELECT CAST(floor(balance / 100) AS BIGINT) AS bin, CAST(count(*) AS BIGINT) AS clients,
       CAST(sum(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS defaulters, 100.0 * sum(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END) / count(*) AS default_rate
FROM bank_marketing_v3 WHERE balance IS NOT NULL GROUP BY 1
