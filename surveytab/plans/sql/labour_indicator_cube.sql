WITH p AS (
  SELECT Ano AS ano, Trimestre AS trimestre, UF AS uf, V2007 AS sex, V2010 AS race, VD4001, VD4002, V1028,
    CASE WHEN V2009 >= 0 AND V2009 <= 14 THEN '[0,14]' WHEN V2009 > 14 AND V2009 <= 23 THEN '(14,23]'
      WHEN V2009 > 23 AND V2009 <= 33 THEN '(23,33]' WHEN V2009 > 33 AND V2009 <= 43 THEN '(33,43]'
      WHEN V2009 > 43 AND V2009 <= 53 THEN '(43,53]' WHEN V2009 > 53 AND V2009 <= 63 THEN '(53,63]'
      WHEN V2009 > 63 THEN '(63,Inf]' END AS age_band
  FROM (SELECT DISTINCT * FROM panel_respondents)),
c AS (
  SELECT ano, trimestre,
    concat_ws(',', CASE WHEN grouping(uf) = 0 THEN 'uf' END, CASE WHEN grouping(sex) = 0 THEN 'sex' END,
              CASE WHEN grouping(race) = 0 THEN 'race' END, CASE WHEN grouping(age_band) = 0 THEN 'age_band' END) AS dims,
    uf, sex, race, age_band, count(*) AS people,
    coalesce(sum(V1028) FILTER (VD4002 = '1'), 0) AS employed, coalesce(sum(V1028) FILTER (VD4002 = '2'), 0) AS unemployed,
    coalesce(sum(V1028) FILTER (VD4001 = '2'), 0) AS outside
  FROM p GROUP BY ano, trimestre, CUBE (uf, sex, race, age_band))
SELECT *, unemployed / nullif(employed + unemployed, 0) AS rate FROM c
