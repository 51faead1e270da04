-- National share of each merged search method per benefit status, every quarter.
WITH p AS (SELECT DISTINCT * FROM respondents),
c AS (SELECT Ano AS ano, Trimestre AS trimestre, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit,
    CASE WHEN V4072A = '1' THEN 'contacted an employer' WHEN V4072A IN ('3', '4') THEN 'employment agency'
      WHEN V4072A = '5' THEN 'civil-service exam' WHEN V4072A = '6' THEN 'relative, friend or colleague'
      WHEN V4072A = '7' THEN 'steps to start a business' WHEN V4072A IN ('8', '9') THEN 'no action or other'
      ELSE coalesce(b.label, V4072A) END AS method, sum(V1028) AS n
  FROM p LEFT JOIN search_codebook b ON p.V4072A = b.code
  WHERE VI5002A IN ('1', '2') AND V4072A IS NOT NULL GROUP BY ALL)
SELECT ano, trimestre, benefit, method, n, n / nullif(sum(n) OVER (PARTITION BY ano, trimestre, benefit), 0) AS share FROM c
