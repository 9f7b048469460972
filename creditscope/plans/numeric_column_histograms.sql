WITH vals AS (
  UNPIVOT (SELECT age::double AS age, balance::double AS balance, day::double AS day, duration::double AS duration,
                  campaign::double AS campaign, pdays::double AS pdays, previous::double AS previous FROM bank_marketing)
  ON age, balance, day, duration, campaign, pdays, previous INTO NAME column_name VALUE x
), shape AS (
  SELECT column_name, count(*) AS n, min(x) AS a, max(x) AS b, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
  FROM vals GROUP BY column_name
), bars AS (
  SELECT *, CASE WHEN a = b THEN 1 ELSE ceil((b - a) / greatest(1, least((b - a) / (log2(n) + 1),
              CASE WHEN iqr > 0 THEN 2 * iqr / pow(n, 1 / 3.0) END)))::int END AS m
  FROM shape
), grid AS (
  SELECT column_name, unnest(range(m))::int AS bin, a, b, m FROM bars
), edges AS (
  SELECT *, a + (b - a) * bin / m AS lo, a + (b - a) * (bin + 1) / m AS hi FROM grid
)
SELECT e.column_name, e.bin, e.lo, e.hi, count(v.x) AS clients
FROM edges e LEFT JOIN (SELECT column_name, x, count(*) AS c, unnest(range(count(*))) AS i FROM vals GROUP BY column_name, x) v
  ON v.column_name = e.column_name AND v.x >= e.lo AND (v.x < e.hi OR e.bin = e.m - 1)
GROUP BY ALL
