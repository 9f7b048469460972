-- Rows and percent share per raw job value of the first extract, null included.
SELECT job, CAST(count(*) AS BIGINT) AS rows, 100.0 * count(*) / (SELECT count(*) FROM bank_marketing) AS share
FROM bank_marketing GROUP BY job
