-- Split of discouraged people by sex (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')),
c AS (SELECT CASE V2007 WHEN '1' THEN 'man' WHEN '2' THEN 'woman' ELSE V2007 END AS sex, sum(V1028) AS n FROM d GROUP BY 1)
SELECT sex, n, n / nullif(sum(n) OVER (), 0) AS prop FROM c
