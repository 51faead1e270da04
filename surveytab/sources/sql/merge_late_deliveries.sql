-- Per person key, the rows of the latest delivery; exact copies once.
WITH r AS (SELECT *, max(published_at) OVER (PARTITION BY Ano, Trimestre, UPA, V1008, V1014, V2003) AS latest FROM respondents)
SELECT DISTINCT * EXCLUDE (latest) FROM r WHERE published_at = latest
