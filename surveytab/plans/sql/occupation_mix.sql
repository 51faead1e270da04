-- Occupation-group shares per state among rows with an occupation code (2022 Q4).
WITH p AS (SELECT DISTINCT * FROM respondents WHERE Ano = 2022 AND Trimestre = 4),
names AS (SELECT UF, min(Nome_UF) AS state FROM municipalities GROUP BY UF),
c AS (
  SELECT UF, V1028 AS w,
    CASE WHEN V4010 LIKE '0000%' THEN 'ill_defined' WHEN V4010 LIKE '0%' THEN 'armed_forces'
      WHEN V4010 LIKE '1%' THEN 'managers' WHEN V4010 LIKE '2%' THEN 'professionals'
      WHEN V4010 LIKE '3%' THEN 'technicians' WHEN V4010 LIKE '4%' THEN 'clerical_support'
      WHEN V4010 LIKE '5%' THEN 'service_sales' WHEN V4010 LIKE '6%' THEN 'skilled_agriculture'
      WHEN V4010 LIKE '7%' THEN 'craft_trades' WHEN V4010 LIKE '8%' THEN 'machine_operators'
      WHEN V4010 LIKE '9%' THEN 'elementary' ELSE 'number' END AS grp
  FROM p WHERE V4010 IS NOT NULL),
t AS (SELECT UF, sum(w) AS tot,
    sum(w) FILTER (WHERE grp = 'ill_defined') AS ill_defined, sum(w) FILTER (WHERE grp = 'armed_forces') AS armed_forces,
    sum(w) FILTER (WHERE grp = 'managers') AS managers, sum(w) FILTER (WHERE grp = 'professionals') AS professionals,
    sum(w) FILTER (WHERE grp = 'technicians') AS technicians, sum(w) FILTER (WHERE grp = 'clerical_support') AS clerical_support,
    sum(w) FILTER (WHERE grp = 'service_sales') AS service_sales, sum(w) FILTER (WHERE grp = 'skilled_agriculture') AS skilled_agriculture,
    sum(w) FILTER (WHERE grp = 'craft_trades') AS craft_trades, sum(w) FILTER (WHERE grp = 'machine_operators') AS machine_operators,
    sum(w) FILTER (WHERE grp = 'elementary') AS elementary, sum(w) FILTER (WHERE grp = 'number') AS number
  FROM c GROUP BY UF)
SELECT t.UF AS uf, names.state,
  ill_defined / nullif(tot, 0) AS ill_defined, armed_forces / nullif(tot, 0) AS armed_forces,
  managers / nullif(tot, 0) AS managers, professionals / nullif(tot, 0) AS professionals,
  technicians / nullif(tot, 0) AS technicians, clerical_support / nullif(tot, 0) AS clerical_support,
  service_sales / nullif(tot, 0) AS service_sales, skilled_agriculture / nullif(tot, 0) AS skilled_agriculture,
  craft_trades / nullif(tot, 0) AS craft_trades, machine_operators / nullif(tot, 0) AS machine_operators,
  elementary / nullif(tot, 0) AS elementary, number / nullif(tot, 0) AS number
FROM t LEFT JOIN names ON t.UF = names.UF
