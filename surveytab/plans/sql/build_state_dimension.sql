-- One row per (state code, state name) with its number of municipality rows.
SELECT UF AS uf, Nome_UF AS state, count(*) AS municipalities FROM municipalities GROUP BY ALL
