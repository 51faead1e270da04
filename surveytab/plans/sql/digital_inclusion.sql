-- Share answering yes to each digital-inclusion item, by state and benefit status (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2')),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
t AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit,
    coalesce(sum(V1028) FILTER (WHERE S070021 = '1'), 0) / nullif(sum(V1028) FILTER (WHERE S070021 IS NOT NULL), 0) AS S070021,
    coalesce(sum(V1028) FILTER (WHERE S070041 = '1'), 0) / nullif(sum(V1028) FILTER (WHERE S070041 IS NOT NULL), 0) AS S070041,
    coalesce(sum(V1028) FILTER (WHERE S07004A1 = '1'), 0) / nullif(sum(V1028) FILTER (WHERE S07004A1 IS NOT NULL), 0) AS S07004A1,
    coalesce(sum(V1028) FILTER (WHERE S07006 = '1'), 0) / nullif(sum(V1028) FILTER (WHERE S07006 IS NOT NULL), 0) AS S07006,
    coalesce(sum(V1028) FILTER (WHERE S07007 = '1'), 0) / nullif(sum(V1028) FILTER (WHERE S07007 IS NOT NULL), 0) AS S07007
  FROM p GROUP BY ALL)
SELECT t.UF AS uf, names.state, benefit, S070021, S070041, S07004A1, S07006, S07007
FROM t JOIN names ON t.UF = names.UF WHERE names.state IS NOT NULL
