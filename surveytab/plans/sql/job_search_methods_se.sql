-- Share of each merged search method within state and benefit status, unrounded, with bootstrap standard error (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents
  WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2') AND V4072A IS NOT NULL),
g AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit,
    CASE WHEN V4072A = '1' THEN 'contacted an employer' WHEN V4072A IN ('3', '4') THEN 'employment agency'
      WHEN V4072A = '5' THEN 'civil-service exam' WHEN V4072A = '6' THEN 'relative, friend or colleague'
      WHEN V4072A = '7' THEN 'steps to start a business' WHEN V4072A IN ('8', '9') THEN 'no action or other'
      ELSE coalesce(b.label, V4072A) END AS method, V1028, V1028_reps
  FROM p LEFT JOIN search_codebook b ON p.V4072A = b.code),
reps AS (SELECT UF, benefit, method, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM g),
cell AS (SELECT UF, benefit, method, sum(V1028) AS n FROM g GROUP BY ALL),
cellr AS (SELECT UF, benefit, method, i, sum(rep) AS nr FROM reps GROUP BY ALL),
tot AS (SELECT UF, benefit, sum(V1028) AS n FROM g GROUP BY ALL),
totr AS (SELECT UF, benefit, i, sum(rep) AS nr FROM reps GROUP BY ALL),
sh AS (SELECT cell.UF, cell.benefit, cell.method, cell.n / nullif(tot.n, 0) AS share FROM cell JOIN tot USING (UF, benefit)),
shr AS (SELECT cellr.UF, cellr.benefit, cellr.method, cellr.i, cellr.nr / nullif(totr.nr, 0) AS sr
  FROM cellr JOIN totr USING (UF, benefit, i))
SELECT sh.UF AS uf, sh.benefit, sh.method, sh.share,
  CASE WHEN count(shr.sr) = 200 THEN sqrt(sum((shr.sr - sh.share) * (shr.sr - sh.share)) / 199) END AS share_se
FROM sh JOIN shr USING (UF, benefit, method) GROUP BY sh.UF, sh.benefit, sh.method, sh.share
