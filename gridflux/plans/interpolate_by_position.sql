WITH gd AS (
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM demand_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                             ORDER BY landed_at ASC, record_id ASC) = 1),
d AS (SELECT respondent, ts, mw, row_number() OVER (PARTITION BY respondent ORDER BY ts) AS pos FROM gd WHERE type = 'D'),
e AS (SELECT *, last_value(CASE WHEN mw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
       first_value(CASE WHEN mw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb FROM d),
f AS (SELECT e.*, a.mw AS xa, b.mw AS xb FROM e LEFT JOIN d a ON a.respondent = e.respondent AND a.pos = e.pa LEFT JOIN d b ON b.respondent = e.respondent AND b.pos = e.pb)
SELECT respondent, ts, CASE WHEN mw IS NOT NULL THEN mw
  WHEN xa IS NOT NULL AND xb IS NOT NULL THEN xa + (xb - xa) * (pos - pa) / (pb - pa)
  ELSE coalesce(xb, xa) END AS mw FROM f
