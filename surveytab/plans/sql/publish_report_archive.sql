-- Rows of each of the six tabulations in every quarter delivered, 0 where a result is empty.
WITH p AS (SELECT DISTINCT * FROM respondents),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
b AS (SELECT * FROM p WHERE VI5002A IN ('1', '2')),
result AS (
SELECT DISTINCT Ano, Trimestre, 'digital_inclusion' AS "table", b.UF, VI5002A AS k
  FROM b JOIN names ON b.UF = names.UF WHERE names.state IS NOT NULL
UNION ALL SELECT DISTINCT Ano, Trimestre, 'internet_frequency', UF, '' FROM b WHERE S07001A IS NOT NULL
UNION ALL SELECT DISTINCT Ano, Trimestre, 'occupation_mix', UF, '' FROM p WHERE V4010 IS NOT NULL
UNION ALL SELECT DISTINCT Ano, Trimestre, 'sector_mix', UF, '' FROM p WHERE V4013 LIKE '00000%'
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 1101 AND 3002 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 5000 AND 39000
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 41000 AND 43000 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 45010 AND 48100
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 49010 AND 53002 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 55000 AND 56020
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 58000 AND 82009 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 84011 AND 88000
  OR TRY_CAST(V4013 AS BIGINT) IN (97000, 99000) OR TRY_CAST(V4013 AS BIGINT) BETWEEN 90000 AND 96090
UNION ALL SELECT DISTINCT Ano, Trimestre, 'job_search_methods', UF,
    CASE WHEN V4072A = '1' THEN 'contacted an employer' WHEN V4072A IN ('3', '4') THEN 'employment agency'
      WHEN V4072A = '5' THEN 'civil-service exam' WHEN V4072A = '6' THEN 'relative, friend or colleague'
      WHEN V4072A = '7' THEN 'steps to start a business' WHEN V4072A IN ('8', '9') THEN 'no action or other'
      ELSE coalesce(c.label, V4072A) END
  FROM b LEFT JOIN search_codebook c ON b.V4072A = c.code WHERE V4072A IS NOT NULL
UNION ALL SELECT DISTINCT Ano, Trimestre, 'formal_contract_rate', UF, '' FROM b),
tables AS (SELECT unnest(['digital_inclusion', 'internet_frequency', 'occupation_mix', 'sector_mix',
  'job_search_methods', 'formal_contract_rate']) AS "table"),
quarters AS (SELECT DISTINCT Ano, Trimestre FROM p)
SELECT q.Ano AS ano, q.Trimestre AS trimestre, t."table", count(r."table") AS rows
FROM quarters q CROSS JOIN tables t
LEFT JOIN result r ON r.Ano = q.Ano AND r.Trimestre = q.Trimestre AND r."table" = t."table"
GROUP BY ALL
