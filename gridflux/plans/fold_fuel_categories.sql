WITH fm AS (
  SELECT respondent, region, fuel_type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, region, fuel_type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM fuel_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, fuel_type, ts
                             ORDER BY landed_at DESC, record_id DESC) = 1),
fold_rules AS (
  SELECT DISTINCT region, source_name, target_name FROM metric_rules WHERE rule_kind = 'fold_mw'),
pure_sources AS (
  SELECT DISTINCT region, source_name FROM fold_rules f
  WHERE NOT EXISTS (SELECT 1 FROM fold_rules t WHERE t.region = f.region AND t.target_name = f.source_name)),
folded AS (
  SELECT respondent, region, fuel_type, ts, sum(mw) AS mw FROM (
    SELECT respondent, region, fuel_type, ts, mw FROM fm
    WHERE NOT EXISTS (SELECT 1 FROM pure_sources s WHERE s.region = fm.region AND s.source_name = fm.fuel_type)
    UNION ALL
    SELECT fm.respondent, fm.region, r.target_name, fm.ts, fm.mw FROM fm
    JOIN fold_rules r ON r.region = fm.region AND r.source_name = fm.fuel_type) u
  GROUP BY ALL)
SELECT respondent, fuel_type, ts, mw FROM folded
