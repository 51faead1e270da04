-- Share answering 1 on the internet-use item per state, one column per benefit status (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents
  WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2') AND S07001A IS NOT NULL),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
t AS (SELECT UF,
    coalesce(sum(V1028) FILTER (WHERE VI5002A = '1' AND S07001A = '1'), 0) / nullif(sum(V1028) FILTER (WHERE VI5002A = '1'), 0) AS recebe,
    coalesce(sum(V1028) FILTER (WHERE VI5002A = '2' AND S07001A = '1'), 0) / nullif(sum(V1028) FILTER (WHERE VI5002A = '2'), 0) AS nao_recebe
  FROM p GROUP BY UF)
SELECT t.UF AS uf, names.state, recebe, nao_recebe FROM t LEFT JOIN names ON t.UF = names.UF
