WITH rows AS (SELECT DISTINCT * FROM respondents WHERE published_at IS NOT NULL),
days AS (
  SELECT unnest(generate_series((SELECT date_trunc('quarter', min(published_at)) FROM rows),
                                (SELECT date_trunc('quarter', max(published_at)) + INTERVAL 3 MONTH FROM rows), INTERVAL 3 MONTH)) AS day),
store AS (
  SELECT day, r.* FROM days JOIN rows r ON r.published_at < day
  QUALIFY published_at = max(published_at) OVER (PARTITION BY day, Ano, Trimestre, UPA, V1008, V1014, V2003)),
rated AS (
  SELECT Ano AS ano, Trimestre AS trimestre, CAST(day AS DATE) AS as_of, count(*) AS rows,
    coalesce(sum(V1028) FILTER (V4071 = '2' AND V4073 = '1' AND V4077 = '1' AND V4074A IN ('03', '04', '05', '06')), 0) AS discouraged,
    coalesce(sum(V1028) FILTER (V2009 >= 14), 0) AS base
  FROM store GROUP BY ALL)
SELECT a.*, a.discouraged / nullif(a.base, 0) AS rate,
  a.discouraged / nullif(a.base, 0) - b.discouraged / nullif(b.base, 0) AS revision
FROM rated a LEFT JOIN rated b ON a.ano = b.ano AND a.trimestre = b.trimestre AND b.as_of = a.as_of - INTERVAL 3 MONTH
