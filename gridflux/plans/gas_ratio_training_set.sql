WITH present AS (
  SELECT respondent, ts, ratio FROM job_capacity_ratios WHERE ratio_name = 'NG_RATIO' AND ratio IS NOT NULL),
hours AS (
  SELECT respondent, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
  FROM present GROUP BY respondent),
known AS (
  SELECT h.respondent, h.ts, a.ts AS ta, a.ratio AS a, b.ts AS tb, b.ratio AS b
  FROM hours h
  ASOF JOIN present a ON a.respondent = h.respondent AND a.ts <= h.ts
  ASOF JOIN present b ON b.respondent = h.respondent AND b.ts >= h.ts),
rows AS (
  SELECT k.respondent, k.ts,
    CASE WHEN ta = tb THEN a ELSE a + (b - a) * epoch(k.ts - ta) / epoch(tb - ta) END AS target,
    f.load_mw, f.temperature_2m, f.coal_ratio, f.nuclear_ratio, f.hydro_ratio, f.oth_ratio, f.wind_ratio, f.solar_ratio, f.batteries_ratio, f.ps_ratio, f.interchange_ratio
  FROM known k LEFT JOIN job_regional_feature_table_columns f USING (respondent, ts)),
filled AS (
  SELECT respondent, ts, target,
    coalesce(last_value(load_mw IGNORE NULLS) OVER past, first_value(load_mw IGNORE NULLS) OVER ahead, 0) AS load_mw,
    coalesce(last_value(temperature_2m IGNORE NULLS) OVER past, first_value(temperature_2m IGNORE NULLS) OVER ahead, 0) AS temperature_2m,
    coalesce(last_value(coal_ratio IGNORE NULLS) OVER past, first_value(coal_ratio IGNORE NULLS) OVER ahead, 0) AS coal_ratio,
    coalesce(last_value(nuclear_ratio IGNORE NULLS) OVER past, first_value(nuclear_ratio IGNORE NULLS) OVER ahead, 0) AS nuclear_ratio,
    coalesce(last_value(hydro_ratio IGNORE NULLS) OVER past, first_value(hydro_ratio IGNORE NULLS) OVER ahead, 0) AS hydro_ratio,
    coalesce(last_value(oth_ratio IGNORE NULLS) OVER past, first_value(oth_ratio IGNORE NULLS) OVER ahead, 0) AS oth_ratio,
    coalesce(last_value(wind_ratio IGNORE NULLS) OVER past, first_value(wind_ratio IGNORE NULLS) OVER ahead, 0) AS wind_ratio,
    coalesce(last_value(solar_ratio IGNORE NULLS) OVER past, first_value(solar_ratio IGNORE NULLS) OVER ahead, 0) AS solar_ratio,
    coalesce(last_value(batteries_ratio IGNORE NULLS) OVER past, first_value(batteries_ratio IGNORE NULLS) OVER ahead, 0) AS batteries_ratio,
    coalesce(last_value(ps_ratio IGNORE NULLS) OVER past, first_value(ps_ratio IGNORE NULLS) OVER ahead, 0) AS ps_ratio,
    coalesce(last_value(interchange_ratio IGNORE NULLS) OVER past, first_value(interchange_ratio IGNORE NULLS) OVER ahead, 0) AS interchange_ratio,
    sin((hour(ts)) * 2 * pi() / 24.0) AS hour_sin,
    cos((hour(ts)) * 2 * pi() / 24.0) AS hour_cos,
    sin((isodow(ts) - 1) * 2 * pi() / 7.0) AS weekday_sin,
    cos((isodow(ts) - 1) * 2 * pi() / 7.0) AS weekday_cos,
    sin((month(ts)) * 2 * pi() / 12.0) AS month_sin,
    cos((month(ts)) * 2 * pi() / 12.0) AS month_cos,
    sin((dayofyear(ts)) * 2 * pi() / 365.25) AS doy_sin,
    cos((dayofyear(ts)) * 2 * pi() / 365.25) AS doy_cos,
    CASE WHEN isodow(ts) > 5 THEN 1.0 ELSE 0.0 END AS weekend,
    year(ts) - min(year(ts)) OVER (PARTITION BY respondent) AS year_trend
  FROM rows
  WINDOW past AS (PARTITION BY respondent ORDER BY ts ROWS UNBOUNDED PRECEDING),
         ahead AS (PARTITION BY respondent ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT respondent, ts, target,
  CASE WHEN min(load_mw) OVER w = max(load_mw) OVER w THEN 0.0
       ELSE (load_mw - avg(load_mw) OVER w) / stddev_pop(load_mw) OVER w END AS load_mw,
  CASE WHEN min(temperature_2m) OVER w = max(temperature_2m) OVER w THEN 0.0
       ELSE (temperature_2m - avg(temperature_2m) OVER w) / stddev_pop(temperature_2m) OVER w END AS temperature_2m,
  CASE WHEN min(coal_ratio) OVER w = max(coal_ratio) OVER w THEN 0.0
       ELSE (coal_ratio - avg(coal_ratio) OVER w) / stddev_pop(coal_ratio) OVER w END AS coal_ratio,
  CASE WHEN min(nuclear_ratio) OVER w = max(nuclear_ratio) OVER w THEN 0.0
       ELSE (nuclear_ratio - avg(nuclear_ratio) OVER w) / stddev_pop(nuclear_ratio) OVER w END AS nuclear_ratio,
  CASE WHEN min(hydro_ratio) OVER w = max(hydro_ratio) OVER w THEN 0.0
       ELSE (hydro_ratio - avg(hydro_ratio) OVER w) / stddev_pop(hydro_ratio) OVER w END AS hydro_ratio,
  CASE WHEN min(oth_ratio) OVER w = max(oth_ratio) OVER w THEN 0.0
       ELSE (oth_ratio - avg(oth_ratio) OVER w) / stddev_pop(oth_ratio) OVER w END AS oth_ratio,
  CASE WHEN min(wind_ratio) OVER w = max(wind_ratio) OVER w THEN 0.0
       ELSE (wind_ratio - avg(wind_ratio) OVER w) / stddev_pop(wind_ratio) OVER w END AS wind_ratio,
  CASE WHEN min(solar_ratio) OVER w = max(solar_ratio) OVER w THEN 0.0
       ELSE (solar_ratio - avg(solar_ratio) OVER w) / stddev_pop(solar_ratio) OVER w END AS solar_ratio,
  CASE WHEN min(batteries_ratio) OVER w = max(batteries_ratio) OVER w THEN 0.0
       ELSE (batteries_ratio - avg(batteries_ratio) OVER w) / stddev_pop(batteries_ratio) OVER w END AS batteries_ratio,
  CASE WHEN min(ps_ratio) OVER w = max(ps_ratio) OVER w THEN 0.0
       ELSE (ps_ratio - avg(ps_ratio) OVER w) / stddev_pop(ps_ratio) OVER w END AS ps_ratio,
  CASE WHEN min(interchange_ratio) OVER w = max(interchange_ratio) OVER w THEN 0.0
       ELSE (interchange_ratio - avg(interchange_ratio) OVER w) / stddev_pop(interchange_ratio) OVER w END AS interchange_ratio,
  CASE WHEN min(hour_sin) OVER w = max(hour_sin) OVER w THEN 0.0
       ELSE (hour_sin - avg(hour_sin) OVER w) / stddev_pop(hour_sin) OVER w END AS hour_sin,
  CASE WHEN min(hour_cos) OVER w = max(hour_cos) OVER w THEN 0.0
       ELSE (hour_cos - avg(hour_cos) OVER w) / stddev_pop(hour_cos) OVER w END AS hour_cos,
  CASE WHEN min(weekday_sin) OVER w = max(weekday_sin) OVER w THEN 0.0
       ELSE (weekday_sin - avg(weekday_sin) OVER w) / stddev_pop(weekday_sin) OVER w END AS weekday_sin,
  CASE WHEN min(weekday_cos) OVER w = max(weekday_cos) OVER w THEN 0.0
       ELSE (weekday_cos - avg(weekday_cos) OVER w) / stddev_pop(weekday_cos) OVER w END AS weekday_cos,
  CASE WHEN min(month_sin) OVER w = max(month_sin) OVER w THEN 0.0
       ELSE (month_sin - avg(month_sin) OVER w) / stddev_pop(month_sin) OVER w END AS month_sin,
  CASE WHEN min(month_cos) OVER w = max(month_cos) OVER w THEN 0.0
       ELSE (month_cos - avg(month_cos) OVER w) / stddev_pop(month_cos) OVER w END AS month_cos,
  CASE WHEN min(doy_sin) OVER w = max(doy_sin) OVER w THEN 0.0
       ELSE (doy_sin - avg(doy_sin) OVER w) / stddev_pop(doy_sin) OVER w END AS doy_sin,
  CASE WHEN min(doy_cos) OVER w = max(doy_cos) OVER w THEN 0.0
       ELSE (doy_cos - avg(doy_cos) OVER w) / stddev_pop(doy_cos) OVER w END AS doy_cos,
  CASE WHEN min(weekend) OVER w = max(weekend) OVER w THEN 0.0
       ELSE (weekend - avg(weekend) OVER w) / stddev_pop(weekend) OVER w END AS weekend,
  CASE WHEN min(year_trend) OVER w = max(year_trend) OVER w THEN 0.0
       ELSE (year_trend - avg(year_trend) OVER w) / stddev_pop(year_trend) OVER w END AS year_trend
FROM filled
WINDOW w AS (PARTITION BY respondent)
