WITH gd AS (
  WITH gd AS (
    SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
      SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
             landed_at, record_id FROM demand_records) p
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                               ORDER BY landed_at ASC, record_id ASC) = 1)
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM gd),
d AS (SELECT respondent, ts, mw AS x,
        row_number() OVER (PARTITION BY respondent ORDER BY ts) - 1 AS pos,
        count(*) OVER (PARTITION BY respondent) AS n
      FROM gd WHERE type = 'D' AND mw IS NOT NULL),
p AS (SELECT *, CASE WHEN n >= 8760 THEN 8760 WHEN n >= 672 THEN 168 ELSE 24 END AS period FROM d),
kept AS (SELECT * FROM p WHERE n >= 2 * period),
ma AS (
  SELECT *, CASE WHEN pos >= period // 2 AND pos < n - period // 2 THEN
    CASE period WHEN 24 THEN (sum(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) - 0.5 * lag(x, 12) OVER (PARTITION BY respondent ORDER BY pos) - 0.5 * lead(x, 12) OVER (PARTITION BY respondent ORDER BY pos)) / 24
                WHEN 168 THEN (sum(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 84 PRECEDING AND 84 FOLLOWING) - 0.5 * lag(x, 84) OVER (PARTITION BY respondent ORDER BY pos) - 0.5 * lead(x, 84) OVER (PARTITION BY respondent ORDER BY pos)) / 168
                ELSE (sum(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 4380 PRECEDING AND 4380 FOLLOWING) - 0.5 * lag(x, 4380) OVER (PARTITION BY respondent ORDER BY pos) - 0.5 * lead(x, 4380) OVER (PARTITION BY respondent ORDER BY pos)) / 8760 END END AS t0
  FROM kept),
left_fit AS (
  SELECT respondent, regr_slope(t0, pos) AS b, regr_intercept(t0, pos) AS a FROM ma
  WHERE pos >= period // 2 AND pos < period // 2 + period GROUP BY respondent),
right_fit AS (
  SELECT respondent, regr_slope(t0, pos) AS b, regr_intercept(t0, pos) AS a FROM ma
  WHERE pos >= n - period // 2 - period AND pos < n - period // 2 GROUP BY respondent),
tr AS (
  SELECT m.respondent, m.ts, m.x, m.pos, m.period,
    CASE WHEN m.t0 IS NOT NULL THEN m.t0
         WHEN m.pos < m.period // 2 THEN l.a + l.b * m.pos
         ELSE r.a + r.b * m.pos END AS trend
  FROM ma m JOIN left_fit l USING (respondent) JOIN right_fit r USING (respondent)),
phase AS (SELECT respondent, pos % period AS j, avg(x - trend) AS pm FROM tr GROUP BY ALL),
centred AS (SELECT respondent, j, pm - avg(pm) OVER (PARTITION BY respondent) AS seasonal FROM phase)
SELECT t.respondent, t.ts, t.trend, c.seasonal, t.x - t.trend - c.seasonal AS residual
FROM tr t JOIN centred c ON c.respondent = t.respondent AND c.j = t.pos % t.period
