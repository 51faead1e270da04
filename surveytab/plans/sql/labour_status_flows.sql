WITH p AS (
  SELECT *, Ano * 4 + Trimestre AS t,
    CASE WHEN VD4002 = '1' THEN 'employed' WHEN VD4002 = '2' THEN 'unemployed' WHEN VD4001 = '2' THEN 'outside' END AS status,
    count(*) OVER (PARTITION BY Ano, Trimestre, UPA, V1008, V1014, V2007, V2008, V20081, V20082) AS alike
  FROM (SELECT DISTINCT * FROM panel_respondents)
  WHERE V2008 <> 99 AND V20081 <> 99 AND V20082 <> 9999
),
q AS (SELECT * FROM p WHERE alike = 1),
f AS (
  SELECT b.Ano AS ano, b.Trimestre AS trimestre, a.status AS from_status, b.status AS to_status, count(*) AS persons, sum(b.V1028) AS n
  FROM q a JOIN q b ON b.t = a.t + 1 AND a.UPA = b.UPA AND a.V1008 = b.V1008 AND a.V1014 = b.V1014 AND a.V2007 = b.V2007
    AND a.V2008 = b.V2008 AND a.V20081 = b.V20081 AND a.V20082 = b.V20082
  WHERE a.status IS NOT NULL AND b.status IS NOT NULL GROUP BY ALL
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY ano, trimestre, from_status), 0) AS share FROM f
