-- Discouraged people by sex with linearised standard errors over all units of the quarter (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
units AS (SELECT Estrato, count(DISTINCT UPA) AS m FROM p GROUP BY 1),
z AS (SELECT V2007, Estrato, UPA, sum(V1028) AS z FROM p WHERE V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06') GROUP BY ALL),
s AS (SELECT V2007, Estrato, sum(z) AS s, sum(z * z) AS ss FROM z GROUP BY ALL)
SELECT V2007, sum(s) AS n,
  sqrt(greatest(sum(CASE WHEN m > 1 THEN m / (m - 1) * (ss - s * s / m) ELSE s * s END), 0)) AS n_se
FROM s JOIN units USING (Estrato) GROUP BY V2007
