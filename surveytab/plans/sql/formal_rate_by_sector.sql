-- Signed work-card rate per economic sector (2022 Q4).
WITH s AS (SELECT CASE WHEN V4013 LIKE '00000%' THEN 'ill_defined'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 1101 AND 3002 THEN 'agriculture'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 5000 AND 39000 THEN 'industry'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 41000 AND 43000 THEN 'construction'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 45010 AND 48100 THEN 'trade'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 49010 AND 53002 THEN 'transport'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 55000 AND 56020 THEN 'accommodation_food'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 58000 AND 82009 THEN 'information_finance'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 84011 AND 88000 THEN 'public_admin_social'
    WHEN TRY_CAST(V4013 AS BIGINT) = 97000 THEN 'domestic'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 90000 AND 96090 OR TRY_CAST(V4013 AS BIGINT) = 99000 THEN 'other_services' END AS sector, V4029, V1028 FROM (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4)),
c AS (SELECT sector, coalesce(sum(V1028) FILTER (WHERE V4029 = '1'), 0) AS yes,
    coalesce(sum(V1028) FILTER (WHERE V4029 = '2'), 0) AS no
  FROM s WHERE sector IS NOT NULL AND V4029 IN ('1', '2') GROUP BY 1)
SELECT sector, yes, no, yes / nullif(yes + no, 0) AS rate FROM c
