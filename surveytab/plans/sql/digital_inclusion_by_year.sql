-- National share answering yes to each digital-inclusion item by benefit status, every fourth quarter.
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Trimestre = 4 AND VI5002A IN ('1', '2')),
l AS (SELECT Ano AS ano, CASE WHEN VI5002A = '1' THEN 'recebe' ELSE 'nao_recebe' END AS benefit, V1028, item, answer
  FROM p CROSS JOIN LATERAL (VALUES ('S070021', S070021), ('S070041', S070041), ('S07004A1', S07004A1),
    ('S07006', S07006), ('S07007', S07007)) AS v(item, answer))
SELECT ano, benefit, item,
  coalesce(sum(V1028) FILTER (WHERE answer = '1'), 0) / nullif(sum(V1028) FILTER (WHERE answer IS NOT NULL), 0) AS share
FROM l GROUP BY ALL HAVING count(answer) > 0
