WITH RECURSIVE p AS (
  SELECT *, Ano * 4 + Trimestre AS t,
    CASE WHEN VD4002 = '1' THEN 'employed' WHEN VD4002 = '2' THEN 'unemployed' WHEN VD4001 = '2' THEN 'outside' END AS status,
    count(*) OVER (PARTITION BY Ano, Trimestre, UPA, V1008, V1014, V2007, V2008, V20081, V20082) AS alike,
    hash(UPA, V1008, V1014, V2007, V2008, V20081, V20082) AS person
  FROM (SELECT DISTINCT * FROM panel_respondents)
  WHERE V2008 <> 99 AND V20081 <> 99 AND V20082 <> 9999),
q AS (SELECT person, t, Ano, V2007, status, V1028 FROM p WHERE alike = 1),
-- One row per visit, with the spell that is open after it: its start and the quarters followed.
v AS (
  SELECT person, t, status, V2007 AS sex, false AS is_open, 0 AS k, Ano AS ano, V1028 AS w
  FROM q WHERE NOT EXISTS (FROM q b WHERE b.person = q.person AND b.t = q.t - 1)
  UNION ALL
  SELECT q.person, q.t, q.status, v.sex,
    CASE WHEN v.is_open THEN q.status IS NOT NULL AND q.status <> 'employed'
      ELSE coalesce(q.status = 'unemployed' AND v.status IN ('employed', 'outside'), false) END,
    CASE WHEN v.is_open AND q.status IS NOT NULL THEN v.k + 1 ELSE 0 END,
    CASE WHEN v.is_open THEN v.ano ELSE q.Ano END, CASE WHEN v.is_open THEN v.w ELSE q.V1028 END
  FROM v JOIN q ON q.person = v.person AND q.t = v.t + 1),
c AS (
  SELECT ano, sex, k AS quarters, count(*) AS spells, sum(w) AS at_risk, coalesce(sum(w) FILTER (status = 'employed'), 0) AS found
  FROM v WHERE k > 0 GROUP BY ALL)
SELECT *, found / nullif(at_risk, 0) AS find_rate,
  CASE WHEN bool_or(at_risk = 0) OVER s THEN NULL ELSE product(1 - found / nullif(at_risk, 0)) OVER s END AS without_work
FROM c WINDOW s AS (PARTITION BY ano, sex ORDER BY quarters)
