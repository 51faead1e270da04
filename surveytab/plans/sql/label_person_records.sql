-- Every distinct person row with readable classes.
SELECT Ano, Trimestre, UPA, V1008, V1014, V2003, V1028 AS weight, CASE WHEN V4010 IS NULL THEN NULL WHEN V4010 LIKE '0000%' THEN 'ill_defined' WHEN V4010 LIKE '0%' THEN 'armed_forces'
      WHEN V4010 LIKE '1%' THEN 'managers' WHEN V4010 LIKE '2%' THEN 'professionals'
      WHEN V4010 LIKE '3%' THEN 'technicians' WHEN V4010 LIKE '4%' THEN 'clerical_support'
      WHEN V4010 LIKE '5%' THEN 'service_sales' WHEN V4010 LIKE '6%' THEN 'skilled_agriculture'
      WHEN V4010 LIKE '7%' THEN 'craft_trades' WHEN V4010 LIKE '8%' THEN 'machine_operators'
      WHEN V4010 LIKE '9%' THEN 'elementary' ELSE 'number' END AS grp, CASE WHEN V4013 LIKE '00000%' THEN 'ill_defined'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 1101 AND 3002 THEN 'agriculture'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 5000 AND 39000 THEN 'industry'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 41000 AND 43000 THEN 'construction'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 45010 AND 48100 THEN 'trade'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 49010 AND 53002 THEN 'transport'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 55000 AND 56020 THEN 'accommodation_food'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 58000 AND 82009 THEN 'information_finance'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 84011 AND 88000 THEN 'public_admin_social'
    WHEN TRY_CAST(V4013 AS BIGINT) = 97000 THEN 'domestic'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 90000 AND 96090 OR TRY_CAST(V4013 AS BIGINT) = 99000 THEN 'other_services' END AS sector, CASE WHEN V2009 > 14 AND V2009 <= 23 THEN '(14,23]' WHEN V2009 > 23 AND V2009 <= 33 THEN '(23,33]'
    WHEN V2009 > 33 AND V2009 <= 43 THEN '(33,43]' WHEN V2009 > 43 AND V2009 <= 53 THEN '(43,53]'
    WHEN V2009 > 53 AND V2009 <= 63 THEN '(53,63]' WHEN V2009 > 63 THEN '(63,Inf]' END AS age_band,
  CASE V2007 WHEN '1' THEN 'man' WHEN '2' THEN 'woman' ELSE V2007 END AS sex,
  CASE V2010 WHEN '1' THEN 'white' WHEN '2' THEN 'black' WHEN '3' THEN 'Asian' WHEN '4' THEN 'mixed'
    WHEN '5' THEN 'Indigenous' ELSE V2010 END AS race,
  CASE VI5002A WHEN '1' THEN 'recebe' WHEN '2' THEN 'nao_recebe' END AS benefit
FROM (SELECT DISTINCT * FROM respondents)
