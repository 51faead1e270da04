-- Search-method codes seen in the data or listed in the codebook, with label, merged method, rows and estimate.
WITH p AS (SELECT DISTINCT * FROM respondents),
seen AS (SELECT V4072A AS code, count(*) AS rows, sum(V1028) AS n FROM p WHERE V4072A IS NOT NULL GROUP BY 1),
codes AS (SELECT code FROM seen UNION SELECT code FROM search_codebook)
SELECT codes.code, b.label,
  CASE WHEN codes.code = '1' THEN 'contacted an employer' WHEN codes.code IN ('3', '4') THEN 'employment agency'
    WHEN codes.code = '5' THEN 'civil-service exam' WHEN codes.code = '6' THEN 'relative, friend or colleague'
    WHEN codes.code = '7' THEN 'steps to start a business' WHEN codes.code IN ('8', '9') THEN 'no action or other'
    ELSE coalesce(b.label, codes.code) END AS method,
  coalesce(seen.rows, 0) AS rows, coalesce(seen.n, 0) AS n
FROM codes LEFT JOIN seen ON codes.code = seen.code LEFT JOIN search_codebook b ON codes.code = b.code
