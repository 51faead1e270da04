-- The 47 data lines after the 4 preamble lines of each series file, split on ';', text as written.
WITH l AS (SELECT source, line_no, string_split(text, ';') AS f FROM report_lines WHERE line_no BETWEEN 5 AND 51)
SELECT source, line_no::INTEGER AS line_no, f[1] AS region, f[2] AS period, f[3] AS populacao, f[4] AS ocupadas,
  f[5] AS ocupadas_informais, f[6] AS desocupadas, f[7] AS fora_forca
FROM l
