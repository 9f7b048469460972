-- Deposit uptake by whole minutes of the last call and contact channel.
SELECT CASE WHEN duration >= 600 THEN '10+' ELSE CAST(duration // 60 AS VARCHAR) END AS duration_band, contact,
       CAST(count(*) AS BIGINT) AS clients, CAST(sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS takers,
       100.0 * sum(CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS rate
FROM bank_marketing WHERE duration IS NOT NULL GROUP BY 1, 2
