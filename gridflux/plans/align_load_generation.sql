WITH fm AS (
  SELECT respondent, region, fuel_type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, region, fuel_type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM fuel_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, fuel_type, ts
                             ORDER BY landed_at DESC, record_id DESC) = 1),
gd AS (
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM demand_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                             ORDER BY landed_at ASC, record_id ASC) = 1)
SELECT respondent, ts, max(CASE WHEN s = 'D' THEN mw END) AS load_mw, max(CASE WHEN s = 'TI' THEN mw END) AS interchange_mw,
  max(CASE WHEN s = 'NG' THEN mw END) AS ng_mw
FROM (SELECT respondent, ts, type AS s, mw FROM gd WHERE type IN ('D', 'TI')
      UNION ALL SELECT respondent, ts, 'NG', mw FROM fm WHERE fuel_type = 'NG') u GROUP BY ALL
