-- Share of each merged search method within state and benefit status, rounded half-even to 3 places (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents
  WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2') AND V4072A IS NOT NULL),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
c AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit,
    CASE WHEN V4072A = '1' THEN 'contacted an employer' WHEN V4072A IN ('3', '4') THEN 'employment agency'
      WHEN V4072A = '5' THEN 'civil-service exam' WHEN V4072A = '6' THEN 'relative, friend or colleague'
      WHEN V4072A = '7' THEN 'steps to start a business' WHEN V4072A IN ('8', '9') THEN 'no action or other'
      ELSE coalesce(b.label, V4072A) END AS method, sum(V1028) AS n
  FROM p LEFT JOIN search_codebook b ON p.V4072A = b.code GROUP BY ALL),
s AS (SELECT UF, benefit, method, round_even(n / nullif(sum(n) OVER (PARTITION BY UF, benefit), 0), 3) AS share FROM c)
SELECT s.UF AS uf, names.state, method,
  coalesce(max(share) FILTER (WHERE benefit = 'recebe'), 0) AS recebe,
  coalesce(max(share) FILTER (WHERE benefit = 'nao_recebe'), 0) AS nao_recebe
FROM s LEFT JOIN names ON s.UF = names.UF GROUP BY s.UF, names.state, method
