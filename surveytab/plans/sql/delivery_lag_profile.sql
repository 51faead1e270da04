-- Distinct rows per survey quarter by the number of quarters between the survey quarter and delivery.
SELECT Ano AS ano, Trimestre AS trimestre,
  ((year(published_at) * 4 + quarter(published_at) - 1) - (Ano * 4 + Trimestre - 1))::INTEGER AS lag_quarters,
  count(*) AS rows
FROM (SELECT DISTINCT * FROM respondents) GROUP BY ALL
