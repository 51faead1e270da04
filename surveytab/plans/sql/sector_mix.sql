-- Economic-sector shares per state among rows with a classifiable activity code (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
c AS (
  SELECT UF, V1028 AS w, CASE
    WHEN V4013 LIKE '00000%' THEN 'ill_defined'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 1101 AND 3002 THEN 'agriculture'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 5000 AND 39000 THEN 'industry'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 41000 AND 43000 THEN 'construction'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 45010 AND 48100 THEN 'trade'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 49010 AND 53002 THEN 'transport'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 55000 AND 56020 THEN 'accommodation_food'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 58000 AND 82009 THEN 'information_finance'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 84011 AND 88000 THEN 'public_admin_social'
    WHEN TRY_CAST(V4013 AS BIGINT) = 97000 THEN 'domestic'
    WHEN TRY_CAST(V4013 AS BIGINT) BETWEEN 90000 AND 96090 OR TRY_CAST(V4013 AS BIGINT) = 99000 THEN 'other_services'
  END AS sector FROM p),
t AS (SELECT UF, sum(w) AS tot,
    sum(w) FILTER (WHERE sector = 'ill_defined') AS ill_defined, sum(w) FILTER (WHERE sector = 'agriculture') AS agriculture,
    sum(w) FILTER (WHERE sector = 'industry') AS industry, sum(w) FILTER (WHERE sector = 'construction') AS construction,
    sum(w) FILTER (WHERE sector = 'trade') AS trade, sum(w) FILTER (WHERE sector = 'transport') AS transport,
    sum(w) FILTER (WHERE sector = 'accommodation_food') AS accommodation_food,
    sum(w) FILTER (WHERE sector = 'information_finance') AS information_finance,
    sum(w) FILTER (WHERE sector = 'public_admin_social') AS public_admin_social,
    sum(w) FILTER (WHERE sector = 'domestic') AS domestic, sum(w) FILTER (WHERE sector = 'other_services') AS other_services
  FROM c WHERE sector IS NOT NULL GROUP BY UF)
SELECT t.UF AS uf, names.state,
  ill_defined / nullif(tot, 0) AS ill_defined, agriculture / nullif(tot, 0) AS agriculture,
  industry / nullif(tot, 0) AS industry, construction / nullif(tot, 0) AS construction,
  trade / nullif(tot, 0) AS trade, transport / nullif(tot, 0) AS transport,
  accommodation_food / nullif(tot, 0) AS accommodation_food, information_finance / nullif(tot, 0) AS information_finance,
  public_admin_social / nullif(tot, 0) AS public_admin_social, domestic / nullif(tot, 0) AS domestic,
  other_services / nullif(tot, 0) AS other_services
FROM t LEFT JOIN names ON t.UF = names.UF
