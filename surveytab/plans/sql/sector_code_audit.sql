-- Every activity code seen with its sector, row count and estimate.
SELECT V4013 AS code, CASE WHEN V4013 LIKE '00000%' THEN 'ill_defined'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 1101 AND 3002 THEN 'agriculture'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 5000 AND 39000 THEN 'industry'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 41000 AND 43000 THEN 'construction'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 45010 AND 48100 THEN 'trade'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 49010 AND 53002 THEN 'transport'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 55000 AND 56020 THEN 'accommodation_food'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 58000 AND 82009 THEN 'information_finance'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 84011 AND 88000 THEN 'public_admin_social'
    WHEN TRY_CAST(V4013 AS BIGINT) = 97000 THEN 'domestic'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 90000 AND 96090 OR TRY_CAST(V4013 AS BIGINT) = 99000 THEN 'other_services' END AS sector, count(*) AS rows, sum(V1028) AS n
FROM (SELECT DISTINCT * FROM respondents) WHERE V4013 IS NOT NULL GROUP BY V4013
