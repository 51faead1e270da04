-- Rows written for each of the six tabulations of the quarter (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
b AS (SELECT * FROM p WHERE VI5002A IN ('1', '2'))
SELECT 'digital_inclusion' AS "table", count(*) AS rows
  FROM (SELECT DISTINCT b.UF, VI5002A FROM b JOIN names ON b.UF = names.UF WHERE names.state IS NOT NULL)
UNION ALL SELECT 'internet_frequency', count(DISTINCT UF) FROM b WHERE S07001A IS NOT NULL
UNION ALL SELECT 'occupation_mix', count(DISTINCT UF) FROM p WHERE V4010 IS NOT NULL
UNION ALL SELECT 'sector_mix', count(DISTINCT UF) FROM p WHERE V4013 LIKE '00000%'
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 1101 AND 3002 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 5000 AND 39000
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 41000 AND 43000 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 45010 AND 48100
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 49010 AND 53002 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 55000 AND 56020
  OR TRY_CAST(V4013 AS BIGINT) BETWEEN 58000 AND 82009 OR TRY_CAST(V4013 AS BIGINT) BETWEEN 84011 AND 88000
  OR TRY_CAST(V4013 AS BIGINT) IN (97000, 99000) OR TRY_CAST(V4013 AS BIGINT) BETWEEN 90000 AND 96090
UNION ALL SELECT 'job_search_methods', count(*) FROM (SELECT DISTINCT UF,
    CASE WHEN V4072A = '1' THEN 'contacted an employer' WHEN V4072A IN ('3', '4') THEN 'employment agency'
      WHEN V4072A = '5' THEN 'civil-service exam' WHEN V4072A = '6' THEN 'relative, friend or colleague'
      WHEN V4072A = '7' THEN 'steps to start a business' WHEN V4072A IN ('8', '9') THEN 'no action or other'
      ELSE coalesce(c.label, V4072A) END
  FROM b LEFT JOIN search_codebook c ON b.V4072A = c.code WHERE V4072A IS NOT NULL)
UNION ALL SELECT 'formal_contract_rate', count(DISTINCT UF) FROM b
