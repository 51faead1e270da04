-- Distinct person rows of one quarter (2022 Q4), every column unchanged.
SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4
