-- Share answering 1 on the internet-use item per state and benefit status, with bootstrap standard error (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents
  WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2') AND S07001A IS NOT NULL),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
g AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit, S07001A, V1028, V1028_reps FROM p),
c AS (SELECT UF, benefit, coalesce(sum(V1028) FILTER (WHERE S07001A = '1'), 0) / nullif(sum(V1028), 0) AS share FROM g GROUP BY ALL),
r AS (SELECT UF, benefit, i, coalesce(sum(rep) FILTER (WHERE S07001A = '1'), 0) / nullif(sum(rep), 0) AS sr
  FROM (SELECT UF, benefit, S07001A, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM g) GROUP BY ALL),
x AS (SELECT c.UF, c.benefit, c.share, r.sr FROM c JOIN r USING (UF, benefit))
SELECT x.UF AS uf, names.state, benefit, share,
  CASE WHEN count(sr) = 200 THEN sqrt(sum((sr - share) * (sr - share)) / 199) END AS share_se
FROM x LEFT JOIN names ON x.UF = names.UF
GROUP BY x.UF, names.state, benefit, share
