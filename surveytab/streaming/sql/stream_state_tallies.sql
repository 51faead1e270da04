-- Distinct rows and estimated population per quarter and state.
SELECT Ano AS ano, Trimestre AS trimestre, UF AS uf, count(*) AS rows, sum(V1028) AS n
FROM (SELECT DISTINCT * FROM respondents) GROUP BY ALL
