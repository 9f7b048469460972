-- Cumulative gain of the bin-rate score over the third extract, by descending score.
WITH r AS (
  SELECT id, balance, CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS y, floor(balance / 100) AS b FROM bank_marketing_v3 WHERE balance IS NOT NULL
), s AS (SELECT r.*, avg(y) OVER (PARTITION BY b) AS score FROM r), d AS (SELECT score, count(*) AS c, sum(y) AS p FROM s GROUP BY score),
g AS (
  SELECT score, row_number() OVER (ORDER BY score DESC) AS rank,
         sum(c) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_reviewed,
         sum(p) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS positives_found
  FROM d
)
SELECT CAST(rank AS INTEGER) AS rank, score, CAST(rows_reviewed AS BIGINT) AS rows_reviewed, CAST(positives_found AS BIGINT) AS positives_found,
       rows_reviewed * 1.0 / (SELECT count(*) FROM s) AS share_reviewed,
       positives_found * 1.0 / nullif((SELECT sum(y) FROM s), 0) AS share_found
FROM g
