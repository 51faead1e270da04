WITH p AS (SELECT DISTINCT * FROM panel_respondents WHERE VD4002 IN ('1', '2')),
w AS (
  SELECT Ano, Trimestre, UF, VD4002, r, CASE WHEN r = 0 THEN V1028 ELSE V1028_reps[r] END AS w
  FROM p, range(201) t(r)
),
s AS (
  SELECT Ano, Trimestre, UF, r, sum(CASE WHEN VD4002 = '1' THEN w ELSE 0 END) AS e, sum(CASE WHEN VD4002 = '2' THEN w ELSE 0 END) AS u
  FROM w GROUP BY ALL
),
x AS (SELECT *, CASE WHEN e + u <> 0 THEN u / (e + u) END AS rate FROM s),
f AS (SELECT * FROM x WHERE r = 0)
SELECT f.Ano AS ano, f.Trimestre AS trimestre, f.UF AS uf, f.e AS employed, f.u AS unemployed, f.rate,
  CASE WHEN count(x.rate) = 200 AND f.rate IS NOT NULL THEN sqrt(sum((x.rate - f.rate) ^ 2) / 199) END AS rate_se
FROM f JOIN x ON x.Ano = f.Ano AND x.Trimestre = f.Trimestre AND x.UF = f.UF AND x.r > 0
GROUP BY f.Ano, f.Trimestre, f.UF, f.e, f.u, f.rate
