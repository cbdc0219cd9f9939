WITH fm AS (
  SELECT respondent, region, fuel_type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, region, fuel_type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM fuel_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, fuel_type, ts
                             ORDER BY landed_at DESC, record_id DESC) = 1),
pv AS (SELECT respondent, max(region) AS region, ts,
  max(CASE WHEN fuel_type = 'NG' THEN mw END) AS ng_mw,
  max(CASE WHEN fuel_type = 'COL' THEN mw END) AS col_mw,
  max(CASE WHEN fuel_type = 'NUC' THEN mw END) AS nuc_mw,
  max(CASE WHEN fuel_type = 'WAT' THEN mw END) AS wat_mw,
  max(CASE WHEN fuel_type = 'OTH' THEN mw END) AS oth_mw,
  max(CASE WHEN fuel_type = 'OIL' THEN mw END) AS oil_mw,
  max(CASE WHEN fuel_type = 'WND' THEN mw END) AS wnd_mw,
  max(CASE WHEN fuel_type = 'SUN' THEN mw END) AS sun_mw,
  max(CASE WHEN fuel_type = 'BAT' THEN mw END) AS bat_mw,
  max(CASE WHEN fuel_type = 'GEO' THEN mw END) AS geo_mw,
  max(CASE WHEN fuel_type = 'PS' THEN mw END) AS ps_mw,
  max(CASE WHEN fuel_type = 'SNB' THEN mw END) AS snb_mw,
  max(CASE WHEN fuel_type = 'UES' THEN mw END) AS ues_mw,
  max(CASE WHEN fuel_type = 'OES' THEN mw END) AS oes_mw
FROM fm GROUP BY respondent, ts),
lng AS (SELECT respondent, 'NG' AS fuel_type, ts, ng_mw AS mw FROM pv UNION ALL SELECT respondent, 'COL' AS fuel_type, ts, col_mw AS mw FROM pv UNION ALL SELECT respondent, 'NUC' AS fuel_type, ts, nuc_mw AS mw FROM pv UNION ALL SELECT respondent, 'WAT' AS fuel_type, ts, wat_mw AS mw FROM pv UNION ALL SELECT respondent, 'OTH' AS fuel_type, ts, oth_mw AS mw FROM pv UNION ALL SELECT respondent, 'OIL' AS fuel_type, ts, oil_mw AS mw FROM pv UNION ALL SELECT respondent, 'WND' AS fuel_type, ts, wnd_mw AS mw FROM pv UNION ALL SELECT respondent, 'SUN' AS fuel_type, ts, sun_mw AS mw FROM pv UNION ALL SELECT respondent, 'BAT' AS fuel_type, ts, bat_mw AS mw FROM pv UNION ALL SELECT respondent, 'GEO' AS fuel_type, ts, geo_mw AS mw FROM pv UNION ALL SELECT respondent, 'PS' AS fuel_type, ts, ps_mw AS mw FROM pv UNION ALL SELECT respondent, 'SNB' AS fuel_type, ts, snb_mw AS mw FROM pv UNION ALL SELECT respondent, 'UES' AS fuel_type, ts, ues_mw AS mw FROM pv UNION ALL SELECT respondent, 'OES' AS fuel_type, ts, oes_mw AS mw FROM pv)
SELECT respondent, fuel_type, ts,
  CASE WHEN bool_or(mw IS NULL AND ts < TIMESTAMP '2025-01-01 00:00:00') OVER (PARTITION BY respondent, fuel_type)
       THEN coalesce(mw, first_value(mw IGNORE NULLS) OVER (PARTITION BY respondent, fuel_type ORDER BY ts
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
       ELSE mw END AS mw
FROM lng
