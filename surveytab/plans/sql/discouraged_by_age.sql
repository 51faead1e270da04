-- Split of discouraged people by age band; ages in no band leave the denominator (2022 Q4).
WITH d AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4 AND V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')),
c AS (SELECT CASE WHEN V2009 > 14 AND V2009 <= 23 THEN '(14,23]' WHEN V2009 > 23 AND V2009 <= 33 THEN '(23,33]'
    WHEN V2009 > 33 AND V2009 <= 43 THEN '(33,43]' WHEN V2009 > 43 AND V2009 <= 53 THEN '(43,53]'
    WHEN V2009 > 53 AND V2009 <= 63 THEN '(53,63]' WHEN V2009 > 63 THEN '(63,Inf]' END AS age_band,
  sum(V1028) AS n FROM d GROUP BY 1)
SELECT age_band, n, n / nullif(sum(n) OVER (), 0) AS prop FROM c WHERE age_band IS NOT NULL
