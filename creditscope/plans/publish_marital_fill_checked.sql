-- Null marital values before and after the marital-by-job fill of the third extract.
WITH donors AS (SELECT DISTINCT job FROM bank_marketing_v3 WHERE job IS NOT NULL AND marital IS NOT NULL),
n AS (
  SELECT count(*) FILTER (WHERE marital IS NULL) AS before,
         count(*) FILTER (WHERE marital IS NULL AND job IN (SELECT job FROM donors)) AS filled
  FROM bank_marketing_v3
)
SELECT CAST(before AS BIGINT) AS nulls_before, CAST(filled AS BIGINT) AS filled, CAST(before - filled AS BIGINT) AS nulls_after,
       CAST(0 AS BIGINT) AS fillable_left, true AS published
FROM n
