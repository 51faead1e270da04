-- Share answering yes to each digital-inclusion item by state and benefit status, with bootstrap standard error (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents
  WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2')
    AND coalesce(S070021, S070041, S07004A1, S07006, S07007) IS NOT NULL),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
items AS (SELECT * FROM (VALUES ('S070021'), ('S070041'), ('S07004A1'), ('S07006'), ('S07007')) t(item)),
g AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit, item,
    CASE item WHEN 'S070021' THEN S070021 WHEN 'S070041' THEN S070041 WHEN 'S07004A1' THEN S07004A1
      WHEN 'S07006' THEN S07006 ELSE S07007 END AS answer,
    V1028, V1028_reps
  FROM p CROSS JOIN items),
c AS (SELECT UF, benefit, item,
    coalesce(sum(V1028) FILTER (WHERE answer = '1'), 0) / nullif(sum(V1028) FILTER (WHERE answer IS NOT NULL), 0) AS share
  FROM g GROUP BY ALL),
r AS (SELECT UF, benefit, item, i,
    coalesce(sum(rep) FILTER (WHERE answer = '1'), 0) / nullif(sum(rep) FILTER (WHERE answer IS NOT NULL), 0) AS sr
  FROM (SELECT UF, benefit, item, answer, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM g)
  GROUP BY ALL),
x AS (SELECT c.UF, c.benefit, c.item, c.share, r.sr FROM c JOIN r USING (UF, benefit, item))
SELECT x.UF AS uf, names.state, benefit, item, share,
  CASE WHEN count(sr) = 200 THEN sqrt(sum((sr - share) * (sr - share)) / 199) END AS share_se
FROM x JOIN names ON x.UF = names.UF
WHERE names.state IS NOT NULL
GROUP BY x.UF, names.state, benefit, item, share
