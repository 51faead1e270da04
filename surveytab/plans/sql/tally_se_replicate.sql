-- Population per state and sex with bootstrap standard errors from 200 replicate weights (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
n AS (SELECT UF, V2007, sum(V1028) AS n FROM p GROUP BY ALL),
r AS (SELECT UF, V2007, i, sum(rep) AS nr
  FROM (SELECT UF, V2007, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM p) GROUP BY ALL)
SELECT n.UF, n.V2007, n.n, sqrt(sum((r.nr - n.n) * (r.nr - n.n)) / 199) AS n_se
FROM n JOIN r ON n.UF IS NOT DISTINCT FROM r.UF AND n.V2007 IS NOT DISTINCT FROM r.V2007 GROUP BY n.UF, n.V2007, n.n
