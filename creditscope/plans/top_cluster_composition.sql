-- Counts per dimension level of the mortgage x loan group with the highest mean total score.
WITH p AS (SELECT * FROM bank_marketing WHERE balance >= 0),
f AS (SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.75) AS q3 FROM p),
k AS (SELECT p.* FROM p, f WHERE balance BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
c AS (SELECT quantile_cont(balance, 0.33) AS c1, quantile_cont(balance, 0.66) AS c2 FROM k),
s AS (
  SELECT k.*, CASE WHEN balance <= c1 THEN 1 WHEN balance <= c2 THEN 2 ELSE 3 END AS balance_score,
         CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END + CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END + CASE WHEN lower(trim(deposit)) = 'yes' THEN 1 ELSE 0 END AS product_score,
         CASE WHEN age >= 18 AND age < 30 THEN '18-30' WHEN age >= 30 AND age < 40 THEN '31-40'
       WHEN age >= 40 AND age < 50 THEN '41-50' WHEN age >= 50 AND age < 60 THEN '51-60' WHEN age >= 60 AND age < 100 THEN '60+' END AS age_group
  FROM k, c
), scored AS (
  SELECT *, (['low','medium','high'])[balance_score] AS balance_category, product_score + balance_score AS total_score FROM s
), cl AS (SELECT *, CASE WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 0 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 0 THEN 0 WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 1 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 0 THEN 1
            WHEN CASE WHEN lower(trim(housing)) = 'yes' THEN 1 ELSE 0 END = 0 AND CASE WHEN lower(trim(loan)) = 'yes' THEN 1 ELSE 0 END = 1 THEN 2 ELSE 3 END AS cluster FROM scored),
top AS (SELECT cluster FROM (SELECT cluster, avg(total_score) AS m FROM cl GROUP BY cluster) ORDER BY m DESC, cluster LIMIT 1),
t AS (SELECT * FROM cl WHERE cluster = (SELECT cluster FROM top)),
u AS (
SELECT cluster, 'age_group' AS dimension, CAST(age_group AS VARCHAR) AS level, count(*) AS clients FROM t WHERE age_group IS NOT NULL GROUP BY ALL
UNION ALL SELECT cluster, 'marital' AS dimension, CAST(marital AS VARCHAR) AS level, count(*) AS clients FROM t WHERE marital IS NOT NULL GROUP BY ALL
UNION ALL SELECT cluster, 'education' AS dimension, CAST(education AS VARCHAR) AS level, count(*) AS clients FROM t WHERE education IS NOT NULL GROUP BY ALL
UNION ALL SELECT cluster, 'job' AS dimension, CAST(job AS VARCHAR) AS level, count(*) AS clients FROM t WHERE job IS NOT NULL GROUP BY ALL
)
SELECT CAST(cluster AS INTEGER) AS cluster, dimension, level, CAST(clients AS BIGINT) AS clients FROM u
