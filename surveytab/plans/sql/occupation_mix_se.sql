-- Occupation-group shares per state with bootstrap standard errors of the shares (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4010 IS NOT NULL),
g AS (SELECT UF, CASE WHEN V4010 IS NULL THEN NULL WHEN V4010 LIKE '0000%' THEN 'ill_defined' WHEN V4010 LIKE '0%' THEN 'armed_forces'
      WHEN V4010 LIKE '1%' THEN 'managers' WHEN V4010 LIKE '2%' THEN 'professionals'
      WHEN V4010 LIKE '3%' THEN 'technicians' WHEN V4010 LIKE '4%' THEN 'clerical_support'
      WHEN V4010 LIKE '5%' THEN 'service_sales' WHEN V4010 LIKE '6%' THEN 'skilled_agriculture'
      WHEN V4010 LIKE '7%' THEN 'craft_trades' WHEN V4010 LIKE '8%' THEN 'machine_operators'
      WHEN V4010 LIKE '9%' THEN 'elementary' ELSE 'number' END AS grp, V1028, V1028_reps FROM p),
reps AS (SELECT UF, grp, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM g),
cell AS (SELECT UF, grp, sum(V1028) AS n FROM g GROUP BY ALL),
cellr AS (SELECT UF, grp, i, sum(rep) AS nr FROM reps GROUP BY ALL),
st AS (SELECT UF, sum(V1028) AS n FROM g GROUP BY ALL),
str AS (SELECT UF, i, sum(rep) AS nr FROM reps GROUP BY ALL),
sh AS (SELECT cell.UF, cell.grp, cell.n / nullif(st.n, 0) AS share FROM cell JOIN st USING (UF)),
shr AS (SELECT cellr.UF, cellr.grp, cellr.i, cellr.nr / nullif(str.nr, 0) AS sr FROM cellr JOIN str USING (UF, i))
SELECT sh.UF AS uf, sh.grp, sh.share,
  CASE WHEN count(shr.sr) = 200 THEN sqrt(sum((shr.sr - sh.share) * (shr.sr - sh.share)) / 199) END AS share_se
FROM sh JOIN shr USING (UF, grp) GROUP BY sh.UF, sh.grp, sh.share
