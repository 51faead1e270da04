-- Formal-contract rate per state and benefit status with the 2020 shape and a percent label (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2')),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
shapes AS (SELECT lower(strip_accents(name_state)) AS k, min(geom) AS geom FROM state_shapes WHERE year = 2020 GROUP BY 1),
t AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit,
    sum(V1028) FILTER (WHERE V4029 = '1') AS y, sum(V1028) FILTER (WHERE V4029 = '2') AS n
  FROM p GROUP BY ALL),
r AS (SELECT t.UF AS uf, names.state, benefit, y / nullif(y + n, 0) AS rate FROM t LEFT JOIN names ON t.UF = names.UF)
SELECT uf, state, benefit, rate,
  CASE WHEN rate IS NOT NULL THEN printf('%.1f', round_even(rate, 3) * 100) || '%' END AS label, shapes.geom
FROM r LEFT JOIN shapes ON lower(strip_accents(r.state)) = shapes.k
