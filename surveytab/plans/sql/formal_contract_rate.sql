-- Signed work-card rate per state, one column per benefit status (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2')),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
t AS (SELECT UF,
    sum(V1028) FILTER (WHERE VI5002A = '1' AND V4029 = '1') AS y1, sum(V1028) FILTER (WHERE VI5002A = '1' AND V4029 = '2') AS n1,
    sum(V1028) FILTER (WHERE VI5002A = '2' AND V4029 = '1') AS y2, sum(V1028) FILTER (WHERE VI5002A = '2' AND V4029 = '2') AS n2
  FROM p GROUP BY UF)
SELECT t.UF AS uf, names.state, y1 / nullif(y1 + n1, 0) AS recebe, y2 / nullif(y2 + n2, 0) AS nao_recebe
FROM t LEFT JOIN names ON t.UF = names.UF
