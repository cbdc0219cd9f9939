WITH cal AS (
  WITH gd AS (
    SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
      SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
             landed_at, record_id FROM demand_records) p
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                               ORDER BY landed_at ASC, record_id ASC) = 1)
  SELECT ts, hour(ts) AS hour, isodow(ts) - 1 AS weekday, dayofyear(ts) AS day_of_year, weekofyear(ts) AS iso_week,
    month(ts) AS month, quarter(ts) AS quarter, year(ts) AS year, isodow(ts) >= 6 AS is_weekend, isodow(ts) < 6 AS is_weekday,
    hour(ts) BETWEEN 8 AND 18 AS business_hour,
    epoch(ts - TIMESTAMP '2019-01-01 00:00:00') / 86400.0 / 365.25 AS years_since_start
  FROM (SELECT DISTINCT ts FROM gd))
SELECT ts,
  sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
  sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
  sin(2 * pi() * iso_week / 52) AS week_sin, cos(2 * pi() * iso_week / 52) AS week_cos,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * day_of_year / 365.25) AS doy_sin, cos(2 * pi() * day_of_year / 365.25) AS doy_cos
FROM cal
