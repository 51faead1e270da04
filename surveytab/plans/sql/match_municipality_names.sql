-- The records are cut as in the parse; DuckDB has no Latin-1 decoding, so a byte table does it.
WITH latin AS (SELECT string_agg(chr(i), '' ORDER BY i) AS t FROM range(128, 256) r(i)), f AS (
  SELECT release, max(start) FILTER (name = 'UF') AS u, max(width) FILTER (name = 'UF') AS uw,
    max(start) FILTER (name = 'MUN_NOME') AS s, max(width) FILTER (name = 'MUN_NOME') AS w
  FROM layout_fields GROUP BY ALL),
h AS (SELECT regexp_replace(hex(record), '0D$', '') AS x, f.* FROM microdata_lines JOIN f USING (release)),
r AS (
  SELECT nullif(trim(decode(unhex(substr(x, 2 * u - 1, 2 * uw)))), '') AS uf,
    list_aggregate(list_transform(range(0, length(substr(x, 2 * s - 1, 2 * w)) // 2),
      lambda i: chr(('0x' || substr(x, 2 * (s + i) - 1, 2))::INT)), 'string_agg', '') AS mun
  FROM h),
n AS (
  SELECT uf, trim(regexp_replace(lower(strip_accents(trim(mun))), '\s+', ' ', 'g')) AS name, count(*) AS records
  FROM r WHERE uf IS NOT NULL AND trim(mun) <> '' GROUP BY ALL),
m AS (SELECT UF AS uf, Cod_Municipio, rtrim(left(trim(regexp_replace(lower(strip_accents(Nome_Municipio)), '\s+', ' ', 'g')), 30)) AS other FROM municipalities),
d AS (SELECT n.uf, name, Cod_Municipio, levenshtein(name, other)::INT AS distance FROM n JOIN m USING (uf) WHERE levenshtein(name, other) <= 2),
b AS (SELECT * FROM d QUALIFY distance = min(distance) OVER (PARTITION BY uf, name))
SELECT n.uf, n.name, b.Cod_Municipio AS cod_municipio, b.distance, n.records FROM n LEFT JOIN b USING (uf, name)
