WITH p AS (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL),
n AS (SELECT source, count(*) AS pages FROM p GROUP BY source),
l AS (
  SELECT source, line, count(*) AS with_line
  FROM (SELECT DISTINCT source, text, trim(unnest(string_split(text, chr(10)))) AS line FROM p) WHERE line <> '' GROUP BY source, line
),
b AS (
  SELECT l.source, list(line) AS lines FROM l JOIN n ON l.source IS NOT DISTINCT FROM n.source
  WHERE with_line >= 10 AND with_line > 0.01 * pages GROUP BY l.source
)
SELECT doc_id, d.source,
  CASE WHEN lines IS NULL THEN text
    ELSE array_to_string(list_filter(string_split(text, chr(10)), lambda x: NOT list_contains(lines, trim(x))), chr(10)) END AS text
FROM documents d LEFT JOIN b ON d.source IS NOT DISTINCT FROM b.source
