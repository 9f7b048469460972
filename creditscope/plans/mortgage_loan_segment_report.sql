-- Balance statistics and default rate of the four mortgage x loan segments of the second extract.
WITH r AS (SELECT balance, CASE WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 0 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 0 THEN 1 WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 1 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 0 THEN 2
            WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 0 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 1 THEN 3 ELSE 4 END AS segment_order, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default FROM bank_marketing_v2)
SELECT (['neither','mortgage','loan','both'])[segment_order] AS segment, CAST(segment_order AS INTEGER) AS segment_order,
       CAST(count(*) AS BIGINT) AS clients, avg(balance) AS mean_balance, CAST(quantile_cont(balance, 0.5) AS DOUBLE) AS median_balance,
       CAST(min(balance) AS INTEGER) AS min_balance, CAST(max(balance) AS INTEGER) AS max_balance,
       CAST(sum(is_default) AS BIGINT) AS defaulters, 100.0 * sum(is_default) / count(*) AS default_rate
FROM r GROUP BY segment_order
