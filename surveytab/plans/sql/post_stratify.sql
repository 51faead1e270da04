-- Calibration of base weights to the population of each post-stratum (2022 Q4).
SELECT posest, max(V1029) AS population, sum(V1027) AS base_sum, max(V1029) / nullif(sum(V1027), 0) AS factor,
  sum(V1028) AS final_sum
FROM (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4) GROUP BY 1
