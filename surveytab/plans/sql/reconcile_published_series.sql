WITH s AS (
  SELECT string_split(text, ';') AS f FROM report_lines WHERE line_no BETWEEN 5 AND 51 AND split_part(text, ';', 1) = 'Total'
),
t AS (
  SELECT CAST(right(trim(f[2]), 4) AS INT) AS ano, CAST(left(trim(f[2]), 1) AS INT) AS trimestre, measure,
    CASE WHEN trim(f[i]) = '-' THEN 0 ELSE TRY_CAST(trim(f[i]) AS DOUBLE) END AS published
  FROM s, (VALUES ('population', 3), ('employed', 4), ('unemployed', 6), ('outside', 7)) m(measure, i)
),
p AS (SELECT DISTINCT * FROM panel_respondents),
e AS (
  SELECT Ano AS ano, Trimestre AS trimestre, measure, coalesce(sum(V1028) FILTER (
    CASE measure WHEN 'population' THEN V2009 >= 14 WHEN 'employed' THEN VD4002 = '1' WHEN 'unemployed' THEN VD4002 = '2' ELSE VD4001 = '2' END
  ), 0) / 1000 AS estimate
  FROM p, (VALUES ('population'), ('employed'), ('unemployed'), ('outside')) m(measure) GROUP BY ALL
)
SELECT ano, trimestre, measure, published, estimate, estimate - published AS difference, estimate / nullif(published, 0) AS ratio
FROM t JOIN e USING (ano, trimestre, measure)
