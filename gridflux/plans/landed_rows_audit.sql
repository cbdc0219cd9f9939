WITH landed AS (
  SELECT 'fuel_records' AS feed, respondent AS sender, record_id AS id, landed_at AS landed,
         regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS has_value,
         try_strptime(replace(left(period, 13), 'T', ' '), '%Y-%m-%d %H') IS NOT NULL
           AND regexp_full_match(period, '[0-9-]{10}(T[0-9]{2}| [0-9]{2}:00)') AS has_period FROM fuel_records
  UNION ALL
  SELECT 'demand_records', respondent, record_id, landed_at,
         regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'),
         try_strptime(replace(left(period, 13), 'T', ' '), '%Y-%m-%d %H') IS NOT NULL
           AND regexp_full_match(period, '[0-9-]{10}(T[0-9]{2}| [0-9]{2}:00)') FROM demand_records
  UNION ALL
  SELECT 'gas_volumes', duoarea, record_id, landed_at,
         regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'),
         regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') FROM gas_volumes
  UNION ALL
  SELECT 'capacity_reports', respondent, report_id, received_at, capacity_mw IS NOT NULL, true FROM capacity_reports),
kept AS (
  SELECT 'fuel_records' AS feed, record_id AS id FROM job_load_fuel_mix
  UNION ALL SELECT 'demand_records', record_id FROM job_load_grid_demand
  UNION ALL
  SELECT 'gas_volumes', max_by(record_id, (g.landed_at, record_id)) FROM gas_volumes g JOIN job_load_gas_volumes v
    ON g.duoarea = v.duoarea AND g.process = v.process AND g.period = strftime(v.month, '%Y-%m')
      AND g.landed_at = v.landed_at AND TRY_CAST(trim(g.value) AS DOUBLE) = v.mmcf
  GROUP BY v.duoarea, v.process, v.month
  UNION ALL
  SELECT 'capacity_reports', max_by(report_id, (received_at, report_id)) FROM capacity_reports c
  GROUP BY respondent, reported_at, CASE lower(trim(technology))
    WHEN 'natural gas' THEN 'natural_gas' WHEN 'naturalgas' THEN 'natural_gas' WHEN 'ng' THEN 'natural_gas'
    WHEN 'hydro' THEN 'hydroelectric' WHEN 'pumped storage' THEN 'pumped_storage' WHEN 'solar pv' THEN 'solar'
    WHEN 'solar batteries' THEN 'solar_batteries' WHEN 'solar+storage' THEN 'solar_batteries'
    WHEN 'onshore wind' THEN 'wind' WHEN 'battery' THEN 'batteries' WHEN 'wood/biomass' THEN 'biomass'
    WHEN 'petroleum' THEN 'oil' WHEN 'other sources' THEN 'other' ELSE lower(trim(technology)) END),
judged AS (
  SELECT l.*, CASE WHEN row_number() OVER (PARTITION BY l.feed, l.id) > 1 THEN 'copy'
                   WHEN NOT coalesce(has_period, false) THEN 'bad_period'
                   WHEN l.feed = 'gas_volumes' AND NOT coalesce(has_value, false) THEN 'bad_value'
                   WHEN k.id IS NULL THEN 'superseded' ELSE 'kept' END AS outcome
  FROM landed l LEFT JOIN kept k ON k.feed = l.feed AND k.id = l.id)
SELECT feed, sender, outcome, count(*) AS row_count, count(*) FILTER (NOT coalesce(has_value, false)) AS null_values,
       min(landed) AS first_landed, max(landed) AS last_landed
FROM judged GROUP BY feed, sender, outcome
