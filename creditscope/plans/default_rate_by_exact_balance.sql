-- Observed default rate at each distinct balance of the third extract.
SELECT balance, CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS defaulters,
       sum(CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END) * 1.0 / count(*) AS default_rate
FROM bank_marketing_v3 WHERE balance IS NOT NULL GROUP BY balance
