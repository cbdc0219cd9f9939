WITH gd AS (
  WITH gd AS (
    SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
      SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
             landed_at, record_id FROM demand_records) p
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                               ORDER BY landed_at ASC, record_id ASC) = 1)
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM gd),
hist AS (SELECT respondent, ts, mw FROM gd
         WHERE type = 'D' AND mw IS NOT NULL AND ts <= TIMESTAMP '2025-06-29 23:00:00'),
fut AS (SELECT respondent, ts, mw FROM gd WHERE type = 'DF' AND ts > TIMESTAMP '2025-06-29 23:00:00'),
tail AS (SELECT respondent, ts, mw FROM hist
         QUALIFY row_number() OVER (PARTITION BY respondent ORDER BY ts DESC) <= 168),
hl AS (SELECT respondent, max(ts) AS last_hist FROM hist GROUP BY respondent),
ff AS (SELECT respondent, min(ts) AS first_future FROM fut GROUP BY respondent),
both_sides AS (
  SELECT respondent, ts, mw, 'historical' AS tag FROM tail
  UNION ALL
  SELECT f.respondent, f.ts, f.mw, 'future' FROM fut f
  WHERE NOT EXISTS (SELECT 1 FROM tail t WHERE t.respondent = f.respondent AND t.ts = f.ts))
SELECT b.respondent, b.ts, b.mw, b.tag,
  CAST(date_diff('hour', hl.last_hist, ff.first_future) - 1 AS BIGINT) AS gap_hours
FROM both_sides b LEFT JOIN hl USING (respondent) LEFT JOIN ff USING (respondent)
