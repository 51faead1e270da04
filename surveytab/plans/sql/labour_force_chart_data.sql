-- Stacked-column segments of the labour-force series per quarter, in label order.
WITH l AS (SELECT source, string_split(text, ';') AS f FROM report_lines WHERE line_no BETWEEN 5 AND 51),
v AS (SELECT source, f[1] AS region,
    make_date(TRY_CAST(substring(f[2], 14, 6) AS INTEGER), TRY_CAST(substring(f[2], 1, 1) AS INTEGER) * 3 - 2, 1) AS date,
    TRY_CAST(CASE trim(f[3]) WHEN '-' THEN '0' ELSE trim(f[3]) END AS DOUBLE) AS population, TRY_CAST(CASE trim(f[4]) WHEN '-' THEN '0' ELSE trim(f[4]) END AS DOUBLE) AS employed,
    TRY_CAST(CASE trim(f[5]) WHEN '-' THEN '0' ELSE trim(f[5]) END AS DOUBLE) AS ocupadas_informais, TRY_CAST(CASE trim(f[6]) WHEN '-' THEN '0' ELSE trim(f[6]) END AS DOUBLE) AS desocupadas,
    TRY_CAST(CASE trim(f[7]) WHEN '-' THEN '0' ELSE trim(f[7]) END AS DOUBLE) AS fora_forca FROM l),
w AS (SELECT *, CASE WHEN ocupadas_informais IS NULL THEN employed ELSE employed - ocupadas_informais END AS ocupadas_formais FROM v),
long AS (SELECT source, region, date, population, 'ocupadas_formais' AS name, ocupadas_formais AS value FROM w
  UNION ALL SELECT source, region, date, population, 'ocupadas_informais' AS name, ocupadas_informais AS value FROM w
  UNION ALL SELECT source, region, date, population, 'desocupadas' AS name, desocupadas AS value FROM w
  UNION ALL SELECT source, region, date, population, 'fora_forca' AS name, fora_forca AS value FROM w),
o AS (SELECT *, CASE name WHEN 'desocupadas' THEN 1 WHEN 'fora_forca' THEN 2 WHEN 'ocupadas_formais' THEN 3 ELSE 4 END AS k FROM long),
s AS (SELECT *, coalesce(sum(coalesce(value, 0)) OVER (PARTITION BY source, date ORDER BY k
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM o)
SELECT source, date, name, value, start, start + value AS "end", population FROM s
