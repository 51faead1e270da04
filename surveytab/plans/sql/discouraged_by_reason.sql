-- Split of discouraged people across the four discouragement reasons (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')),
c AS (SELECT V4074A AS code, sum(V1028) AS n FROM d GROUP BY 1)
SELECT code, CASE code WHEN '03' THEN 'no suitable work' WHEN '04' THEN 'no experience or qualification'
    WHEN '05' THEN 'seen as too young or old' WHEN '06' THEN 'no work in the area' ELSE code END AS reason,
  n, n / nullif(sum(n) OVER (), 0) AS prop FROM c
