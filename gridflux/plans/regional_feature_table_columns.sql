WITH fm AS (
  SELECT respondent, region, fuel_type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, region, fuel_type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM fuel_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, fuel_type, ts
                             ORDER BY landed_at DESC, record_id DESC) = 1),
zero_rules AS (SELECT region, source_name AS fuel_type, start_at FROM metric_rules WHERE rule_kind = 'zero_before'),
hrs AS (SELECT DISTINCT respondent, region, ts FROM fm),
due AS (SELECT h.respondent, r.fuel_type, h.ts FROM hrs h JOIN zero_rules r ON r.region = h.region AND h.ts < r.start_at),
mrows AS (SELECT fm.respondent, fm.fuel_type, fm.ts, fm.mw FROM fm
          JOIN (SELECT DISTINCT region, fuel_type FROM zero_rules) k ON k.region = fm.region AND k.fuel_type = fm.fuel_type),
zeroed AS (
SELECT coalesce(m.respondent, d.respondent) AS respondent, coalesce(m.fuel_type, d.fuel_type) AS fuel_type,
       coalesce(m.ts, d.ts) AS ts,
       CASE WHEN d.ts IS NOT NULL THEN coalesce(m.mw, 0.0) ELSE m.mw END AS mw
FROM mrows m FULL JOIN due d ON m.respondent = d.respondent AND m.fuel_type = d.fuel_type AND m.ts = d.ts),
regions AS (SELECT respondent, max(region) AS region FROM fm GROUP BY respondent),
reported AS (
  SELECT z.respondent, g.region, z.fuel_type, z.ts, z.mw FROM zeroed z JOIN regions g USING (respondent)
  UNION ALL
  SELECT respondent, region, fuel_type, ts, mw FROM fm
  WHERE NOT EXISTS (SELECT 1 FROM zero_rules r WHERE r.region = fm.region AND r.fuel_type = fm.fuel_type)),
fold_rules AS (
  SELECT DISTINCT region, source_name, target_name FROM metric_rules WHERE rule_kind = 'fold_mw'),
pure_sources AS (
  SELECT DISTINCT region, source_name FROM fold_rules f
  WHERE NOT EXISTS (SELECT 1 FROM fold_rules t WHERE t.region = f.region AND t.target_name = f.source_name)),
folded AS (
  SELECT respondent, region, fuel_type, ts, sum(mw) AS mw FROM (
    SELECT respondent, region, fuel_type, ts, mw FROM reported
    WHERE NOT EXISTS (SELECT 1 FROM pure_sources s WHERE s.region = reported.region AND s.source_name = reported.fuel_type)
    UNION ALL
    SELECT reported.respondent, reported.region, r.target_name, reported.ts, reported.mw FROM reported
    JOIN fold_rules r ON r.region = reported.region AND r.source_name = reported.fuel_type) u
  GROUP BY ALL),
cap AS (
  SELECT respondent, region, technology, reported_at, capacity_mw FROM (
    SELECT respondent, reported_at, capacity_mw, received_at, report_id,
      CASE WHEN length(upper(trim(region_label))) = 3 THEN coalesce(
        (SELECT min(r) FROM (VALUES ('ALDER'),('BRISK'),('CORAL'),('DUNMORE'),('EMBER'),('FALLOW'),('GRANITE'),
          ('HARBOR'),('IVORY'),('JUNIPER'),('KESTREL'),('LUMEN'),('MARLOW')) v(r)
         WHERE starts_with(r, upper(trim(region_label)))), upper(trim(region_label)))
        ELSE upper(trim(region_label)) END AS region,
      CASE lower(trim(technology))
        WHEN 'natural gas' THEN 'Natural_Gas' WHEN 'naturalgas' THEN 'Natural_Gas' WHEN 'ng' THEN 'Natural_Gas'
        WHEN 'hydro' THEN 'Hydroelectric' WHEN 'pumped storage' THEN 'Pumped_Storage'
        WHEN 'solar pv' THEN 'Solar' WHEN 'solar batteries' THEN 'Solar_Batteries'
        WHEN 'solar+storage' THEN 'Solar_Batteries' WHEN 'onshore wind' THEN 'Wind'
        WHEN 'battery' THEN 'Batteries' WHEN 'wood/biomass' THEN 'Biomass' WHEN 'petroleum' THEN 'Oil'
        WHEN 'other sources' THEN 'Other'
        WHEN 'natural_gas' THEN 'Natural_Gas' WHEN 'coal' THEN 'Coal' WHEN 'nuclear' THEN 'Nuclear'
        WHEN 'hydroelectric' THEN 'Hydroelectric' WHEN 'pumped_storage' THEN 'Pumped_Storage'
        WHEN 'solar' THEN 'Solar' WHEN 'solar_batteries' THEN 'Solar_Batteries' WHEN 'wind' THEN 'Wind'
        WHEN 'batteries' THEN 'Batteries' WHEN 'biomass' THEN 'Biomass' WHEN 'geothermal' THEN 'Geothermal'
        WHEN 'oil' THEN 'Oil' WHEN 'other' THEN 'Other' ELSE technology END AS technology
    FROM capacity_reports) p
  QUALIFY row_number() OVER (PARTITION BY respondent, technology, reported_at
                             ORDER BY received_at DESC, report_id DESC) = 1),
cap_rules AS (
  SELECT DISTINCT region, source_name, target_name FROM metric_rules WHERE rule_kind = 'fold_capacity'),
cap_pure AS (
  SELECT DISTINCT region, source_name FROM cap_rules f
  WHERE NOT EXISTS (SELECT 1 FROM cap_rules t WHERE t.region = f.region AND t.target_name = f.source_name)),
cap_folded AS (
  SELECT respondent, region, technology, reported_at, sum(capacity_mw) AS capacity_mw FROM (
    SELECT respondent, region, technology, reported_at, capacity_mw FROM cap
    WHERE NOT EXISTS (SELECT 1 FROM cap_pure s WHERE s.region = cap.region AND s.source_name = cap.technology)
    UNION ALL
    SELECT cap.respondent, cap.region, r.target_name, cap.reported_at, cap.capacity_mw FROM cap
    JOIN cap_rules r ON r.region = cap.region AND r.source_name = cap.technology) u
  GROUP BY ALL),
gd AS (
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM demand_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                             ORDER BY landed_at ASC, record_id ASC) = 1),
scaled AS (
SELECT respondent, ts,
  CASE WHEN mw IS NULL THEN NULL
       WHEN min(mw) OVER w = max(mw) OVER w THEN 0.0
       ELSE mw / max(abs(mw)) OVER w END AS interchange_ratio
FROM gd WHERE type = 'TI'
WINDOW w AS (PARTITION BY respondent)),
hours AS (
  SELECT b.block_id, b.station_code, b.source, b.requested_at,
         CASE b.source WHEN 'forecast' THEN 3 WHEN 'recent' THEN 2 WHEN 'archive' THEN 1 ELSE 0 END AS priority,
         make_timestamp((b.start_s + i * b.interval_s) * 1000000) AS ts,
         b.temperature_2m[i + 1] AS temperature_2m,
         b.relative_humidity_2m[i + 1] AS relative_humidity_2m,
         b.wind_speed_10m[i + 1] AS wind_speed_10m
  FROM climate_blocks b, range(0, CAST(ceil((b.end_s - b.start_s) / b.interval_s) AS BIGINT)) r(i)
  WHERE b.interval_s > 0 AND b.end_s > b.start_s),
wx AS (
  SELECT station_code, ts, temperature_2m, relative_humidity_2m, wind_speed_10m, source, block_id
  FROM hours
  QUALIFY row_number() OVER (PARTITION BY station_code, ts
                             ORDER BY priority DESC, requested_at DESC, block_id DESC) = 1),
latest AS (SELECT station_code, max(ts) AS last_ts FROM wx GROUP BY station_code),
src AS (
  SELECT w.station_code, w.ts, w.temperature_2m, a.source_month,
    CAST(substr(a.target_month, 1, 4) AS INT) AS ty, CAST(substr(a.target_month, 6, 2) AS INT) AS tm
  FROM wx w JOIN analog_months a ON strftime(w.ts, '%Y-%m') = a.source_month),
moved AS (
  SELECT station_code, source_month, temperature_2m,
    make_timestamp(ty, tm, dayofmonth(ts), hour(ts), minute(ts), 0) AS ts
  FROM src WHERE dayofmonth(ts) <= dayofmonth(last_day(make_date(ty, tm, 1)))),
temperatures AS (
  SELECT station_code, ts, temperature_2m FROM wx
  UNION ALL
  (SELECT m.station_code, m.ts, round_even(m.temperature_2m, 2) AS temperature_2m
FROM moved m JOIN latest l USING (station_code)
WHERE m.ts > l.last_ts
QUALIFY row_number() OVER (PARTITION BY m.station_code, m.ts ORDER BY m.source_month DESC) = 1)),
stamps AS (
  SELECT respondent, ts FROM fm
  UNION SELECT respondent, ts FROM gd WHERE type IN ('D', 'TI')
  UNION SELECT respondent, reported_at FROM cap
  UNION SELECT g.respondent, t.ts FROM temperatures t JOIN climate_stations s USING (station_code)
        JOIN regions g ON g.region = s.region),
spine AS (SELECT g.respondent, g.region, s.ts FROM stamps s JOIN regions g USING (respondent)),
region_stamps AS (SELECT DISTINCT region, ts FROM spine),
station_stamps AS (
  SELECT r.region, r.ts, s.station_code FROM region_stamps r JOIN climate_stations s ON s.region = r.region),
regional AS (
  SELECT x.region, x.ts, avg(t.temperature_2m) AS temperature_2m
  FROM station_stamps x ASOF LEFT JOIN (SELECT * FROM temperatures WHERE temperature_2m IS NOT NULL) t
    ON t.station_code = x.station_code AND t.ts <= x.ts
  GROUP BY ALL),
outputs AS (
  SELECT f.respondent, f.ts, r.ratio_name, f.mw, f.region, r.capacity_technology AS technology,
         r.category, r.min_ratio, r.max_ratio
  FROM folded f JOIN ratio_rules r ON r.region = f.region AND r.mw_metric = f.fuel_type
  WHERE r.capacity_technology IS NOT NULL),
with_capacity AS (
  SELECT o.*, c.capacity_mw FROM outputs o
  ASOF LEFT JOIN (SELECT * FROM cap_folded WHERE capacity_mw IS NOT NULL) c
    ON c.respondent = o.respondent AND c.technology = o.technology AND c.reported_at <= o.ts),
ratios AS (
  SELECT respondent, ts, ratio_name,
    CASE WHEN mw IS NULL THEN NULL
         WHEN capacity_mw > 0 OR (capacity_mw < 0 AND category IN ('storage', 'other'))
           THEN least(greatest(mw / capacity_mw, min_ratio), max_ratio)
         WHEN mw = 0 THEN 0.0 END AS ratio
  FROM with_capacity),
wide_fuels AS (
  SELECT respondent, ts, max(mw) FILTER (fuel_type = 'NG') AS ng_mw, max(mw) FILTER (fuel_type = 'COL') AS col_mw, max(mw) FILTER (fuel_type = 'NUC') AS nuc_mw, max(mw) FILTER (fuel_type = 'WAT') AS wat_mw, max(mw) FILTER (fuel_type = 'OTH') AS oth_mw, max(mw) FILTER (fuel_type = 'WND') AS wnd_mw, max(mw) FILTER (fuel_type = 'SUN') AS sun_mw, max(mw) FILTER (fuel_type = 'BAT') AS bat_mw, max(mw) FILTER (fuel_type = 'PS') AS ps_mw
  FROM folded GROUP BY ALL),
wide_ratios AS (
  SELECT respondent, ts, max(ratio) FILTER (ratio_name = 'NG_RATIO') AS ng_ratio, max(ratio) FILTER (ratio_name = 'COAL_RATIO') AS coal_ratio, max(ratio) FILTER (ratio_name = 'NUCLEAR_RATIO') AS nuclear_ratio, max(ratio) FILTER (ratio_name = 'HYDRO_RATIO') AS hydro_ratio, max(ratio) FILTER (ratio_name = 'OTH_RATIO') AS oth_ratio, max(ratio) FILTER (ratio_name = 'WIND_RATIO') AS wind_ratio, max(ratio) FILTER (ratio_name = 'SOLAR_RATIO') AS solar_ratio, max(ratio) FILTER (ratio_name = 'BATTERIES_RATIO') AS batteries_ratio, max(ratio) FILTER (ratio_name = 'PS_RATIO') AS ps_ratio
  FROM ratios GROUP BY ALL),
wide AS (
  SELECT p.respondent, p.region, p.ts, t.temperature_2m, d.mw AS load_mw, i.mw AS interchange_mw,
         f.* EXCLUDE (respondent, ts), r.* EXCLUDE (respondent, ts), s.interchange_ratio
  FROM spine p
  LEFT JOIN regional t USING (region, ts)
  LEFT JOIN (SELECT respondent, ts, mw FROM gd WHERE type = 'D') d USING (respondent, ts)
  LEFT JOIN (SELECT respondent, ts, mw FROM gd WHERE type = 'TI') i USING (respondent, ts)
  LEFT JOIN wide_fuels f USING (respondent, ts)
  LEFT JOIN wide_ratios r USING (respondent, ts)
  LEFT JOIN scaled s USING (respondent, ts)
  WHERE p.ts BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2027-12-31 23:00:00'),
filled AS (
  SELECT respondent, region, ts,
    CASE WHEN bool_or(temperature_2m IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(temperature_2m IGNORE NULLS) OVER ahead ELSE temperature_2m END AS temperature_2m,
    CASE WHEN bool_or(load_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(load_mw IGNORE NULLS) OVER ahead ELSE load_mw END AS load_mw,
    CASE WHEN bool_or(interchange_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(interchange_mw IGNORE NULLS) OVER ahead ELSE interchange_mw END AS interchange_mw,
    CASE WHEN bool_or(ng_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(ng_mw IGNORE NULLS) OVER ahead ELSE ng_mw END AS ng_mw,
    CASE WHEN bool_or(col_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(col_mw IGNORE NULLS) OVER ahead ELSE col_mw END AS col_mw,
    CASE WHEN bool_or(nuc_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(nuc_mw IGNORE NULLS) OVER ahead ELSE nuc_mw END AS nuc_mw,
    CASE WHEN bool_or(wat_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(wat_mw IGNORE NULLS) OVER ahead ELSE wat_mw END AS wat_mw,
    CASE WHEN bool_or(oth_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(oth_mw IGNORE NULLS) OVER ahead ELSE oth_mw END AS oth_mw,
    CASE WHEN bool_or(wnd_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(wnd_mw IGNORE NULLS) OVER ahead ELSE wnd_mw END AS wnd_mw,
    CASE WHEN bool_or(sun_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(sun_mw IGNORE NULLS) OVER ahead ELSE sun_mw END AS sun_mw,
    CASE WHEN bool_or(bat_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(bat_mw IGNORE NULLS) OVER ahead ELSE bat_mw END AS bat_mw,
    CASE WHEN bool_or(ps_mw IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(ps_mw IGNORE NULLS) OVER ahead ELSE ps_mw END AS ps_mw,
    CASE WHEN bool_or(ng_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(ng_ratio IGNORE NULLS) OVER ahead ELSE ng_ratio END AS ng_ratio,
    CASE WHEN bool_or(coal_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(coal_ratio IGNORE NULLS) OVER ahead ELSE coal_ratio END AS coal_ratio,
    CASE WHEN bool_or(nuclear_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(nuclear_ratio IGNORE NULLS) OVER ahead ELSE nuclear_ratio END AS nuclear_ratio,
    CASE WHEN bool_or(hydro_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(hydro_ratio IGNORE NULLS) OVER ahead ELSE hydro_ratio END AS hydro_ratio,
    CASE WHEN bool_or(oth_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(oth_ratio IGNORE NULLS) OVER ahead ELSE oth_ratio END AS oth_ratio,
    CASE WHEN bool_or(wind_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(wind_ratio IGNORE NULLS) OVER ahead ELSE wind_ratio END AS wind_ratio,
    CASE WHEN bool_or(solar_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(solar_ratio IGNORE NULLS) OVER ahead ELSE solar_ratio END AS solar_ratio,
    CASE WHEN bool_or(batteries_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(batteries_ratio IGNORE NULLS) OVER ahead ELSE batteries_ratio END AS batteries_ratio,
    CASE WHEN bool_or(ps_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(ps_ratio IGNORE NULLS) OVER ahead ELSE ps_ratio END AS ps_ratio,
    CASE WHEN bool_or(interchange_ratio IS NULL AND ts < TIMESTAMP '2025-06-27 23:00:00') OVER everything
         THEN first_value(interchange_ratio IGNORE NULLS) OVER ahead ELSE interchange_ratio END AS interchange_ratio
  FROM wide
  WINDOW everything AS (PARTITION BY respondent),
         ahead AS (PARTITION BY respondent ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT * REPLACE (
  CASE WHEN ts <= TIMESTAMP '2025-06-27 23:00:00' THEN oth_mw END AS oth_mw,
  CASE WHEN ts <= TIMESTAMP '2025-06-27 23:00:00' THEN oth_ratio END AS oth_ratio)
FROM filled
