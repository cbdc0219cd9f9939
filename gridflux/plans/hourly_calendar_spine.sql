WITH fm AS (
  SELECT respondent, region, fuel_type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, region, fuel_type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM fuel_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, fuel_type, ts
                             ORDER BY landed_at DESC, record_id DESC) = 1),
span AS (SELECT respondent, fuel_type, min(ts) AS a, max(ts) AS b FROM fm GROUP BY ALL),
grid AS (SELECT respondent, fuel_type, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM span)
SELECT g.respondent, g.fuel_type, g.ts, CASE WHEN f.ts IS NULL THEN 0.0 ELSE f.mw END AS mw, f.ts IS NULL AS filled
FROM grid g LEFT JOIN fm f USING (respondent, fuel_type, ts)
