-- Each state's share of all discouraged people, numbered by that share (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
c AS (SELECT UF, sum(V1028) AS n FROM d GROUP BY 1),
s AS (SELECT c.UF AS uf, names.state, n, n / nullif(sum(n) OVER (), 0) AS prop FROM c LEFT JOIN names ON c.UF = names.UF)
SELECT uf, state, n, prop, row_number() OVER (ORDER BY prop ASC NULLS FIRST, state ASC NULLS FIRST, uf)::INTEGER AS position FROM s
