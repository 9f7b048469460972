-- Gaussian kernel density of balance for defaulters and non-defaulters of the first extract, brute force.
WITH r AS (SELECT CASE WHEN lower(trim("default")) = 'yes' THEN 1 ELSE 0 END AS g, CAST(balance AS DOUBLE) AS x FROM bank_marketing WHERE balance IS NOT NULL),
s AS (
  SELECT g, count(*) AS n, stddev_samp(x) AS sd, min(x) AS a, max(x) AS b, count(DISTINCT x) AS d FROM r GROUP BY g
), h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE d >= 2),
grid AS (
  SELECT g, k AS point, (a - 3 * h) + k * ((b + 3 * h) - (a - 3 * h)) / 199 AS gx, n, h FROM h, range(200) t(k)
)
SELECT CAST(grid.g AS TINYINT) AS is_default, CAST(point AS INTEGER) AS point, gx AS x,
       sum(exp(-pow((gx - r.x) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN r USING (g) GROUP BY grid.g, point, gx, grid.n, grid.h
