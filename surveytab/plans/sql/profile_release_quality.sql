-- Delivered rows, distinct rows and defect counts per survey quarter.
WITH d AS (SELECT Ano, Trimestre, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM respondents) GROUP BY ALL),
q AS (SELECT Ano, Trimestre, count(*) AS rows,
    count(*) FILTER (WHERE V1028 = 0) AS zero_weight,
    count(*) FILTER (WHERE V2009 IS NULL) AS null_age,
    count(*) FILTER (WHERE published_at >= make_timestamptz(
      ((Ano * 4 + Trimestre + 1) // 4)::BIGINT, (((Ano * 4 + Trimestre + 1) % 4) * 3 + 1)::BIGINT, 1, 0, 0, 0, 'UTC')) AS late_rows,
    count(*) FILTER (WHERE coalesce(len(V1028_reps), -1) <> 200) AS bad_replicates
  FROM respondents GROUP BY ALL)
SELECT q.Ano AS ano, q.Trimestre AS trimestre, rows, distinct_rows, zero_weight, null_age, late_rows, bad_replicates
FROM q JOIN d USING (Ano, Trimestre)
