-- Percent change of mean balance and default rate of each segment against clients with neither product.
WITH r AS (SELECT balance, CASE WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 0 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 0 THEN 1 WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 1 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 0 THEN 2
            WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 0 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 1 THEN 3 ELSE 4 END AS segment_order, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS is_default FROM bank_marketing_v2),
s AS (
  SELECT (['neither','mortgage','loan','both'])[segment_order] AS segment, avg(balance) AS mean_balance,
         100.0 * sum(is_default) / count(*) AS default_rate FROM r GROUP BY segment_order
), c AS (SELECT mean_balance AS cb, default_rate AS cr FROM s WHERE segment = 'neither')
SELECT segment, mean_balance, default_rate,
       100.0 * (mean_balance - cb) / nullif(cb, 0) AS balance_change, 100.0 * (default_rate - cr) / nullif(cr, 0) AS rate_change
FROM s, c WHERE segment <> 'neither'
