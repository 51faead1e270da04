-- Schooling levels within each colour or race group (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V3009A IS NOT NULL),
c AS (SELECT V2010 AS race, V3009A AS education, sum(V1028) AS n FROM p GROUP BY ALL)
SELECT race, education, n, n / nullif(sum(n) OVER (PARTITION BY race), 0) AS share FROM c
