WITH gd AS (
  WITH gd AS (
    SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
      SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
             landed_at, record_id FROM demand_records) p
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                               ORDER BY landed_at ASC, record_id ASC) = 1)
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM gd),
d AS (SELECT respondent, ts, mw, row_number() OVER (PARTITION BY respondent ORDER BY ts) - 1 AS pos
      FROM gd WHERE type = 'D'),
p AS (SELECT respondent, CASE WHEN count(*) >= 672 THEN 168 ELSE 24 END AS period, max(ts) AS last_ts
      FROM d GROUP BY respondent),
phase AS (SELECT d.respondent, d.pos % p.period AS j, avg(d.mw) AS m
          FROM d JOIN p USING (respondent) GROUP BY ALL),
steps AS (SELECT p.respondent, p.period, p.last_ts, r.h FROM p, range(0, 48) r(h))
SELECT s.respondent, CAST(s.h AS INT) AS h, s.last_ts + to_hours(CAST(s.h + 1 AS BIGINT)) AS ts,
  ph.m
  * CASE WHEN s.period = 168 THEN (CASE WHEN (s.h % 168) // 24 < 5 THEN 1.2 ELSE 0.6 END) ELSE 1.0 END
  * CASE WHEN (s.h % s.period) % 24 BETWEEN 8 AND 18 THEN 1.3 ELSE 0.7 END AS forecast
FROM steps s LEFT JOIN phase ph ON ph.respondent = s.respondent AND ph.j = s.h % s.period
