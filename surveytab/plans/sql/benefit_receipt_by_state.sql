-- Share of people in households getting the cash-transfer benefit, per state (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
t AS (SELECT UF, coalesce(sum(V1028) FILTER (WHERE VI5002A = '1'), 0) AS yes,
    coalesce(sum(V1028) FILTER (WHERE VI5002A = '2'), 0) AS no FROM p GROUP BY UF)
SELECT t.UF AS uf, names.state, yes, no, yes / nullif(yes + no, 0) AS share FROM t LEFT JOIN names ON t.UF = names.UF
