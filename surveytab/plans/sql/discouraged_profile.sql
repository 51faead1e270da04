-- All discouraged-worker splits of the quarter in one long table (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
parts AS (
  SELECT 'reason' AS dimension, CASE V4074A WHEN '03' THEN 'no suitable work' WHEN '04' THEN 'no experience or qualification'
      WHEN '05' THEN 'seen as too young or old' WHEN '06' THEN 'no work in the area' ELSE V4074A END AS category, V1028 FROM d
  UNION ALL SELECT 'state', coalesce(names.state, d.UF), V1028 FROM d LEFT JOIN names ON d.UF = names.UF
  UNION ALL SELECT 'sex', CASE V2007 WHEN '1' THEN 'man' WHEN '2' THEN 'woman' ELSE V2007 END, V1028 FROM d
  UNION ALL SELECT 'race', CASE V2010 WHEN '1' THEN 'white' WHEN '2' THEN 'black' WHEN '3' THEN 'Asian' WHEN '4' THEN 'mixed'
      WHEN '5' THEN 'Indigenous' ELSE V2010 END, V1028 FROM d
  UNION ALL SELECT 'education', CASE V3009A WHEN '02' THEN 'preschool' WHEN '03' THEN 'literacy class' WHEN '04' THEN 'adult literacy'
      WHEN '05' THEN 'former primary' WHEN '06' THEN 'former lower secondary' WHEN '07' THEN 'regular basic'
      WHEN '08' THEN 'adult basic' WHEN '09' THEN 'former upper secondary' WHEN '10' THEN 'regular secondary'
      WHEN '11' THEN 'adult secondary' WHEN '12' THEN 'undergraduate' WHEN '13' THEN 'specialisation'
      WHEN '14' THEN 'master''s' WHEN '15' THEN 'doctorate' ELSE V3009A END, V1028 FROM d WHERE V3009A IS NOT NULL
  UNION ALL SELECT 'age', CASE WHEN V2009 > 14 AND V2009 <= 23 THEN '(14,23]' WHEN V2009 > 23 AND V2009 <= 33 THEN '(23,33]'
      WHEN V2009 > 33 AND V2009 <= 43 THEN '(33,43]' WHEN V2009 > 43 AND V2009 <= 53 THEN '(43,53]'
      WHEN V2009 > 53 AND V2009 <= 63 THEN '(53,63]' WHEN V2009 > 63 THEN '(63,Inf]' END, V1028 FROM d
    WHERE V2009 > 14),
c AS (SELECT dimension, category, sum(V1028) AS n FROM parts GROUP BY ALL)
SELECT dimension, category, n, n / nullif(sum(n) OVER (PARTITION BY dimension), 0) AS prop FROM c
