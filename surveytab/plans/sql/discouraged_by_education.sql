-- Split of discouraged people by schooling; no answer leaves the denominator (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06') AND V3009A IS NOT NULL),
c AS (SELECT CASE V3009A WHEN '02' THEN 'preschool' WHEN '03' THEN 'literacy class' WHEN '04' THEN 'adult literacy'
    WHEN '05' THEN 'former primary' WHEN '06' THEN 'former lower secondary' WHEN '07' THEN 'regular basic'
    WHEN '08' THEN 'adult basic' WHEN '09' THEN 'former upper secondary' WHEN '10' THEN 'regular secondary'
    WHEN '11' THEN 'adult secondary' WHEN '12' THEN 'undergraduate' WHEN '13' THEN 'specialisation'
    WHEN '14' THEN 'master''s' WHEN '15' THEN 'doctorate' ELSE V3009A END AS education, sum(V1028) AS n FROM d GROUP BY 1)
SELECT education, n, n / nullif(sum(n) OVER (), 0) AS prop FROM c
