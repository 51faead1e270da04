-- Economic-sector shares per state among rows with a classifiable activity code, with bootstrap standard errors of the shares (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
c AS (
  SELECT UF, V1028, V1028_reps, CASE
    WHEN V4013 LIKE '00000%' THEN 'ill_defined'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 1101 AND 3002 THEN 'agriculture'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 5000 AND 39000 THEN 'industry'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 41000 AND 43000 THEN 'construction'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 45010 AND 48100 THEN 'trade'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 49010 AND 53002 THEN 'transport'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 55000 AND 56020 THEN 'accommodation_food'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 58000 AND 82009 THEN 'information_finance'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 84011 AND 88000 THEN 'public_admin_social'
    WHEN TRY_CAST(V4013 AS BIGINT) = 97000 THEN 'domestic'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 90000 AND 96090 OR TRY_CAST(V4013 AS BIGINT) = 99000 THEN 'other_services'
  END AS sector FROM p),
g AS (SELECT * FROM c WHERE sector IS NOT NULL),
reps AS (SELECT UF, sector, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM g),
cell AS (SELECT UF, sector, sum(V1028) AS n FROM g GROUP BY ALL),
cellr AS (SELECT UF, sector, i, sum(rep) AS nr FROM reps GROUP BY ALL),
st AS (SELECT UF, sum(V1028) AS n FROM g GROUP BY ALL),
str AS (SELECT UF, i, sum(rep) AS nr FROM reps GROUP BY ALL),
sh AS (SELECT cell.UF, cell.sector, cell.n / nullif(st.n, 0) AS share FROM cell JOIN st USING (UF)),
shr AS (SELECT cellr.UF, cellr.sector, cellr.i, cellr.nr / nullif(str.nr, 0) AS sr FROM cellr JOIN str USING (UF, i))
SELECT sh.UF AS uf, sh.sector, sh.share,
  CASE WHEN count(shr.sr) = 200 THEN sqrt(sum((shr.sr - sh.share) * (shr.sr - sh.share)) / 199) END AS share_se
FROM sh JOIN shr USING (UF, sector) GROUP BY sh.UF, sh.sector, sh.share
