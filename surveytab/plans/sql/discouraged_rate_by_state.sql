-- Discouraged people over each state's population aged 14 or more (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
t AS (SELECT UF, coalesce(sum(V1028) FILTER (WHERE V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')), 0) AS discouraged,
    coalesce(sum(V1028) FILTER (WHERE V2009 >= 14), 0) AS base FROM p GROUP BY UF)
SELECT t.UF AS uf, names.state, discouraged, base, discouraged / nullif(base, 0) AS rate FROM t LEFT JOIN names ON t.UF = names.UF
