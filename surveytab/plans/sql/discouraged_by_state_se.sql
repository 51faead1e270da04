-- Discouraged people per state with bootstrap standard error and coefficient of variation (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')),
n AS (SELECT UF, sum(V1028) AS n FROM d GROUP BY UF),
r AS (SELECT UF, i, sum(rep) AS nr FROM (SELECT UF, unnest(V1028_reps) AS rep, generate_subscripts(V1028_reps, 1) AS i FROM d) GROUP BY UF, i),
s AS (SELECT n.UF, n.n, sqrt(sum((r.nr - n.n) * (r.nr - n.n)) / 199) AS n_se FROM n JOIN r ON n.UF = r.UF GROUP BY n.UF, n.n)
SELECT UF AS uf, n, n_se, n_se / nullif(n, 0) AS cv FROM s
