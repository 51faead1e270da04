-- Calibrated population per state and sex and the linearised standard error of sum w'(y - ybar_p),
-- computed by brute force over every cell and every row of the quarter (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
ps AS (SELECT posest, max(V1029) / nullif(sum(V1027), 0) AS f FROM p GROUP BY 1),
r AS (SELECT p.*, V1027 * f AS wc FROM p JOIN ps USING (posest)),
cells AS (SELECT DISTINCT UF AS cu, V2007 AS cs FROM r),
ry AS (SELECT cells.*, r.*, CASE WHEN r.UF IS NOT DISTINCT FROM cu AND r.V2007 IS NOT DISTINCT FROM cs THEN 1.0 ELSE 0.0 END AS y
  FROM cells CROSS JOIN r),
yb AS (SELECT cu, cs, posest, sum(wc * y) / nullif(sum(wc), 0) AS ybar FROM ry GROUP BY ALL),
z AS (SELECT ry.cu, ry.cs, Estrato, UPA, sum(wc * (y - coalesce(ybar, 0))) AS z
  FROM ry JOIN yb ON ry.cu IS NOT DISTINCT FROM yb.cu AND ry.cs IS NOT DISTINCT FROM yb.cs AND ry.posest = yb.posest
  GROUP BY ALL),
h AS (SELECT cu, cs, Estrato, count(*) AS m, avg(z) AS zbar FROM z GROUP BY ALL),
v AS (SELECT z.cu, z.cs, sum(CASE WHEN m > 1 THEN m / (m - 1) * (z - zbar) * (z - zbar) ELSE z * z END) AS var
  FROM z JOIN h ON z.cu IS NOT DISTINCT FROM h.cu AND z.cs IS NOT DISTINCT FROM h.cs AND z.Estrato = h.Estrato GROUP BY ALL),
n AS (SELECT UF, V2007, sum(wc) AS n FROM r GROUP BY ALL)
SELECT n.UF, n.V2007, n.n, sqrt(greatest(v.var, 0)) AS n_se
FROM n JOIN v ON n.UF IS NOT DISTINCT FROM v.cu AND n.V2007 IS NOT DISTINCT FROM v.cs
