-- Share answering yes to each digital-inclusion item by age band (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
b AS (SELECT *, CASE WHEN V2009 > 14 AND V2009 <= 23 THEN '(14,23]' WHEN V2009 > 23 AND V2009 <= 33 THEN '(23,33]'
    WHEN V2009 > 33 AND V2009 <= 43 THEN '(33,43]' WHEN V2009 > 43 AND V2009 <= 53 THEN '(43,53]'
    WHEN V2009 > 53 AND V2009 <= 63 THEN '(53,63]' WHEN V2009 > 63 THEN '(63,Inf]' END AS age_band FROM p),
l AS (UNPIVOT (SELECT age_band, V1028, S070021, S070041, S07004A1, S07006, S07007 FROM b WHERE age_band IS NOT NULL)
  ON S070021, S070041, S07004A1, S07006, S07007 INTO NAME item VALUE answer)
SELECT age_band, item, coalesce(sum(V1028) FILTER (WHERE answer = '1'), 0) / nullif(sum(V1028), 0) AS share
FROM l GROUP BY age_band, item
