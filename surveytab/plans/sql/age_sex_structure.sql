-- Population by age band and sex as shares of the quarter's total (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
c AS (SELECT CASE WHEN V2009 >= 0 AND V2009 <= 14 THEN '[0,14]' WHEN V2009 > 14 AND V2009 <= 23 THEN '(14,23]'
    WHEN V2009 > 23 AND V2009 <= 33 THEN '(23,33]' WHEN V2009 > 33 AND V2009 <= 43 THEN '(33,43]'
    WHEN V2009 > 43 AND V2009 <= 53 THEN '(43,53]' WHEN V2009 > 53 AND V2009 <= 63 THEN '(53,63]'
    WHEN V2009 > 63 THEN '(63,Inf]' END AS age_band, V2007 AS sex, sum(V1028) AS n
  FROM p GROUP BY ALL)
SELECT age_band, sex, n, n / nullif(sum(n) OVER (), 0) AS share FROM c
