-- Stacked-bar segments of unrounded method shares per benefit panel and state; states in reader order (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents
  WHERE Ano = 2022 AND Trimestre = 4 AND VI5002A IN ('1', '2') AND V4072A IS NOT NULL),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
c AS (SELECT UF, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit,
    CASE WHEN V4072A = '1' THEN 'contacted an employer' WHEN V4072A IN ('3', '4') THEN 'employment agency'
      WHEN V4072A = '5' THEN 'civil-service exam' WHEN V4072A = '6' THEN 'relative, friend or colleague'
      WHEN V4072A = '7' THEN 'steps to start a business' WHEN V4072A IN ('8', '9') THEN 'no action or other'
      ELSE coalesce(b.label, V4072A) END AS method, sum(V1028) AS n
  FROM p LEFT JOIN search_codebook b ON p.V4072A = b.code GROUP BY ALL),
s AS (SELECT c.UF AS uf, names.state, benefit, method, n / nullif(sum(n) OVER (PARTITION BY c.UF, benefit), 0) AS share
  FROM c LEFT JOIN names ON c.UF = names.UF WHERE names.state IS NOT NULL),
o AS (SELECT state, row_number() OVER (ORDER BY state COLLATE noaccent.nocase, state)::INTEGER AS state_position
  FROM (SELECT DISTINCT state FROM s))
SELECT benefit, uf, s.state, method, share,
  coalesce(sum(coalesce(share, 0)) OVER (PARTITION BY benefit, uf ORDER BY method DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
  coalesce(sum(coalesce(share, 0)) OVER (PARTITION BY benefit, uf ORDER BY method DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + share AS "end",
  state_position
FROM s JOIN o ON s.state = o.state
