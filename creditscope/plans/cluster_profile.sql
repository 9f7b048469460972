-- Profile of the four mortgage x loan groups of scored customers (0 neither .. 3 both).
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
g AS (
  SELECT cluster, avg(total_score) AS avg_total_score, avg(balance) AS avg_balance, CAST(sum(balance) AS BIGINT) AS total_balance,
         CAST(count(*) AS BIGINT) AS client_count FROM cl GROUP BY cluster
),
m_balance_category AS (
  SELECT cluster, v AS top_balance_category FROM (
    SELECT cluster, v, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, list_position(['low','medium','high'], v)) AS rk
    FROM (SELECT cluster, balance_category AS v, count(*) AS n FROM cl WHERE balance_category IS NOT NULL GROUP BY ALL)
  ) WHERE rk = 1
),m_age_group AS (
  SELECT cluster, v AS top_age_group FROM (
    SELECT cluster, v, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, list_position(['18-30','31-40','41-50','51-60','60+'], v)) AS rk
    FROM (SELECT cluster, age_group AS v, count(*) AS n FROM cl WHERE age_group IS NOT NULL GROUP BY ALL)
  ) WHERE rk = 1
),m_job AS (
  SELECT cluster, v AS top_job FROM (
    SELECT cluster, v, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, v) AS rk
    FROM (SELECT cluster, job AS v, count(*) AS n FROM cl WHERE job IS NOT NULL GROUP BY ALL)
  ) WHERE rk = 1
),m_marital AS (
  SELECT cluster, v AS top_marital FROM (
    SELECT cluster, v, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, v) AS rk
    FROM (SELECT cluster, marital AS v, count(*) AS n FROM cl WHERE marital IS NOT NULL GROUP BY ALL)
  ) WHERE rk = 1
),m_education AS (
  SELECT cluster, v AS top_education FROM (
    SELECT cluster, v, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, v) AS rk
    FROM (SELECT cluster, education AS v, count(*) AS n FROM cl WHERE education IS NOT NULL GROUP BY ALL)
  ) WHERE rk = 1
)
SELECT CAST(g.cluster AS INTEGER) AS cluster, avg_total_score, avg_balance, total_balance, client_count,
       top_balance_category, top_age_group, top_job, top_marital, top_education
FROM g
LEFT JOIN m_balance_category USING (cluster)
LEFT JOIN m_age_group USING (cluster)
LEFT JOIN m_job USING (cluster)
LEFT JOIN m_marital USING (cluster)
LEFT JOIN m_education USING (cluster)
