WITH gd AS (
  WITH gd AS (
    SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
      SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
             landed_at, record_id FROM demand_records) p
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                               ORDER BY landed_at ASC, record_id ASC) = 1)
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM gd),
d AS (SELECT respondent, ts, mw AS x,
        row_number() OVER (PARTITION BY respondent ORDER BY ts) - 1 AS pos,
        count(*) OVER (PARTITION BY respondent) AS n
      FROM gd WHERE type = 'D' AND mw IS NOT NULL),
f AS (SELECT *,
        avg(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 360 PRECEDING AND 359 FOLLOWING) AS t720,
        count(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 360 PRECEDING AND 359 FOLLOWING) AS c720,
        avg(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 84 PRECEDING AND 83 FOLLOWING) AS t168,
        count(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 84 PRECEDING AND 83 FOLLOWING) AS c168,
        avg(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING) AS t24,
        count(x) OVER (PARTITION BY respondent ORDER BY pos ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING) AS c24
      FROM d),
raw AS (SELECT respondent, ts, x, pos,
          CASE WHEN n >= 720 THEN (CASE WHEN c720 >= 360 THEN t720 END)
               WHEN n >= 168 THEN (CASE WHEN c168 >= 84 THEN t168 END)
               ELSE (CASE WHEN c24 >= 12 THEN t24 END) END AS t0
        FROM f),
filled AS (SELECT respondent, ts, x, pos,
             coalesce(last_value(t0 IGNORE NULLS) OVER (PARTITION BY respondent ORDER BY pos
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      first_value(t0 IGNORE NULLS) OVER (PARTITION BY respondent ORDER BY pos
                                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS trend
           FROM raw),
seas AS (SELECT respondent, ts, x, trend,
           avg(x - trend) OVER (PARTITION BY respondent, pos % 24)
           + 0.5 * avg(x - trend) OVER (PARTITION BY respondent, pos % 168) AS seasonal
         FROM filled)
SELECT respondent, ts, trend, seasonal, x - trend - seasonal AS residual FROM seas
