-- Rows, sampling units and weight totals per stratum (2022 Q4).
SELECT Estrato AS estrato, count(*) AS rows, count(DISTINCT UPA) AS units, sum(V1028) AS weight, sum(V1027) AS base_weight
FROM (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4) GROUP BY 1
