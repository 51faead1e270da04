WITH p AS (SELECT DISTINCT * FROM respondents WHERE V4010 IS NOT NULL AND V2009 IS NOT NULL),
g AS (
  SELECT Ano AS ano, Trimestre AS trimestre, V2009 AS age, CASE WHEN V4010 IS NULL THEN NULL WHEN V4010 LIKE '0000%' THEN 'ill_defined' WHEN V4010 LIKE '0%' THEN 'armed_forces'
      WHEN V4010 LIKE '1%' THEN 'managers' WHEN V4010 LIKE '2%' THEN 'professionals'
      WHEN V4010 LIKE '3%' THEN 'technicians' WHEN V4010 LIKE '4%' THEN 'clerical_support'
      WHEN V4010 LIKE '5%' THEN 'service_sales' WHEN V4010 LIKE '6%' THEN 'skilled_agriculture'
      WHEN V4010 LIKE '7%' THEN 'craft_trades' WHEN V4010 LIKE '8%' THEN 'machine_operators'
      WHEN V4010 LIKE '9%' THEN 'elementary' ELSE 'number' END AS grp, unnest(range(0, 201)) AS r,
    unnest(list_prepend(V1028, V1028_reps)) AS w FROM p),
s AS (SELECT ano, trimestre, grp, r, age, sum(w) AS w FROM g GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY ano, trimestre, grp, r ORDER BY age) AS below, sum(w) OVER (PARTITION BY ano, trimestre, grp, r) AS total FROM s),
a AS (
  SELECT ano, trimestre, grp, quantile, r, min(age) FILTER (total > 0 AND below >= (quantile - 1e-9) * total) AS age
  FROM c, (VALUES (0.25::DOUBLE), (0.5), (0.75)) q(quantile) GROUP BY ALL)
SELECT ano, trimestre, grp, quantile, max(age) FILTER (r = 0) AS age,
  CASE WHEN count(age) FILTER (r > 0) = 200 THEN list_sort(list(age) FILTER (r > 0))[6] END AS lower,
  CASE WHEN count(age) FILTER (r > 0) = 200 THEN list_sort(list(age) FILTER (r > 0))[195] END AS upper
FROM a GROUP BY ALL
