-- Signed work-card rate per state and benefit status over yes or no answers, with bootstrap standard error (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents
  WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2') AND V4029 IN ('1', '2')),
g AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit, V4029, V1028, V1028_reps FROM p),
c AS (SELECT UF, benefit, sum(V1028) FILTER (WHERE V4029 = '1') AS y, sum(V1028) AS t FROM g GROUP BY ALL),
r AS (SELECT UF, benefit, i, coalesce(sum(rep) FILTER (WHERE V4029 = '1'), 0) AS yr, sum(rep) AS tr
  FROM (SELECT UF, benefit, V4029, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM g) GROUP BY ALL),
x AS (SELECT c.UF, c.benefit, coalesce(c.y, 0) / nullif(c.t, 0) AS rate, r.yr / nullif(r.tr, 0) AS rr FROM c JOIN r USING (UF, benefit))
SELECT UF AS uf, benefit, rate,
  CASE WHEN count(rr) = 200 THEN sqrt(sum((rr - rate) * (rr - rate)) / 199) END AS rate_se
FROM x GROUP BY UF, benefit, rate
