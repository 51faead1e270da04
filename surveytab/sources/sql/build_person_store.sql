-- Distinct person rows, every column unchanged.
SELECT DISTINCT * FROM respondents
