-- Share of people in households getting the cash-transfer benefit, per state and quarter.
WITH t AS (SELECT Ano AS ano, Trimestre AS trimestre, UF AS uf,
    coalesce(sum(V1028) FILTER (WHERE VI5002A = '1'), 0) AS yes, coalesce(sum(V1028) FILTER (WHERE VI5002A = '2'), 0) AS no
  FROM (SELECT DISTINCT * FROM respondents) GROUP BY ALL)
SELECT ano, trimestre, uf, yes, no, yes / nullif(yes + no, 0) AS share FROM t
