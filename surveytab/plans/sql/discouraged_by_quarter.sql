-- Discouraged people and their rate in the population aged 14 or more, every quarter.
WITH p AS (SELECT DISTINCT * FROM respondents),
t AS (SELECT Ano AS ano, Trimestre AS trimestre, coalesce(sum(V1028) FILTER (WHERE V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')), 0) AS discouraged,
    coalesce(sum(V1028) FILTER (WHERE V2009 >= 14), 0) AS base FROM p GROUP BY ALL)
SELECT ano, trimestre, discouraged, base, discouraged / nullif(base, 0) AS rate FROM t
