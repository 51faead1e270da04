-- Split of discouraged people by colour or race (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')),
c AS (SELECT CASE V2010 WHEN '1' THEN 'white' WHEN '2' THEN 'black' WHEN '3' THEN 'Asian' WHEN '4' THEN 'mixed'
    WHEN '5' THEN 'Indigenous' ELSE V2010 END AS race, sum(V1028) AS n FROM d GROUP BY 1)
SELECT race, n, n / nullif(sum(n) OVER (), 0) AS prop FROM c
