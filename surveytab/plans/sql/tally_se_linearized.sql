-- Population per state and sex with linearised standard errors; units with no row in a cell count as zero (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
units AS (SELECT Estrato, count(DISTINCT UPA) AS m FROM p GROUP BY 1),
z AS (SELECT UF, V2007, Estrato, UPA, sum(V1028) AS z FROM p GROUP BY ALL),
s AS (SELECT UF, V2007, Estrato, sum(z) AS s, sum(z * z) AS ss FROM z GROUP BY ALL)
SELECT UF, V2007, sum(s) AS n,
  sqrt(greatest(sum(CASE WHEN m > 1 THEN m / (m - 1) * (ss - s * s / m) ELSE s * s END), 0)) AS n_se
FROM s JOIN units USING (Estrato) GROUP BY UF, V2007
