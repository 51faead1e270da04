-- Every occupation code seen with its major group, row count and estimate.
SELECT V4010 AS code, CASE WHEN V4010 IS NULL THEN NULL WHEN V4010 LIKE '0000%' THEN 'ill_defined' WHEN V4010 LIKE '0%' THEN 'armed_forces'
      WHEN V4010 LIKE '1%' THEN 'managers' WHEN V4010 LIKE '2%' THEN 'professionals'
      WHEN V4010 LIKE '3%' THEN 'technicians' WHEN V4010 LIKE '4%' THEN 'clerical_support'
      WHEN V4010 LIKE '5%' THEN 'service_sales' WHEN V4010 LIKE '6%' THEN 'skilled_agriculture'
      WHEN V4010 LIKE '7%' THEN 'craft_trades' WHEN V4010 LIKE '8%' THEN 'machine_operators'
      WHEN V4010 LIKE '9%' THEN 'elementary' ELSE 'number' END AS grp, count(*) AS rows, sum(V1028) AS n
FROM (SELECT DISTINCT * FROM respondents) WHERE V4010 IS NOT NULL GROUP BY V4010
