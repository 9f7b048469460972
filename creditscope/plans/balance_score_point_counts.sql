-- Weighted scatter points of balance against total score of the scored customers.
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
)
SELECT balance, CAST(total_score AS INTEGER) AS total_score, CAST(count(*) AS BIGINT) AS points FROM scored GROUP BY 1, 2
