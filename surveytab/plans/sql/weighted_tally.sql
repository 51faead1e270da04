-- Estimated population per observed (state, colour or race) (2022 Q4).
SELECT UF, V2010, sum(V1028) AS n
FROM (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4) GROUP BY ALL
