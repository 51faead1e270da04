-- Discouraged people over each state's population aged 14 or more, with bootstrap standard error (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
g AS (SELECT UF, coalesce(V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06'), false) AS disc,
    coalesce(V2009 >= 14, false) AS adult, V1028, V1028_reps FROM p),
k AS (SELECT * FROM g WHERE disc OR adult),
t AS (SELECT UF, coalesce(sum(V1028) FILTER (WHERE disc), 0) / nullif(coalesce(sum(V1028) FILTER (WHERE adult), 0), 0) AS rate
  FROM k GROUP BY UF),
r AS (SELECT UF, i, coalesce(sum(rep) FILTER (WHERE disc), 0) / nullif(coalesce(sum(rep) FILTER (WHERE adult), 0), 0) AS rr
  FROM (SELECT UF, disc, adult, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM k) GROUP BY ALL),
x AS (SELECT t.UF, t.rate, r.rr FROM t JOIN r USING (UF))
SELECT x.UF AS uf, names.state, rate,
  CASE WHEN count(rr) = 200 THEN sqrt(sum((rr - rate) * (rr - rate)) / 199) END AS rate_se
FROM x LEFT JOIN names ON x.UF = names.UF
GROUP BY x.UF, names.state, rate
