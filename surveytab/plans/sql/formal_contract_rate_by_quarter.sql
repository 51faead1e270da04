-- Signed work-card rate per state, every quarter.
WITH c AS (SELECT Ano AS ano, Trimestre AS trimestre, UF AS uf,
    coalesce(sum(V1028) FILTER (WHERE V4029 = '1'), 0) AS yes, coalesce(sum(V1028) FILTER (WHERE V4029 = '2'), 0) AS no
  FROM (SELECT DISTINCT * FROM respondents) WHERE V4029 IN ('1', '2') GROUP BY ALL)
SELECT ano, trimestre, uf, yes, no, yes / nullif(yes + no, 0) AS rate FROM c
