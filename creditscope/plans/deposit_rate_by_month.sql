-- Deposit uptake by normalised month of last contact.
WITH r AS (
  SELECT lower(trim(month)) AS month, list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))) AS month_order,
         CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END AS took
  FROM bank_marketing
)
SELECT month, CAST(month_order AS INTEGER) AS month_order, CAST(count(*) AS BIGINT) AS clients, CAST(sum(took) AS BIGINT) AS takers,
       100.0 * sum(took) / count(*) AS rate
FROM r WHERE month_order IS NOT NULL AND month_order > 0 GROUP BY month, month_order
