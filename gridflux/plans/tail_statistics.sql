WITH gd AS (
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM demand_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                             ORDER BY landed_at ASC, record_id ASC) = 1),
d AS (SELECT respondent, ts, mw, row_number() OVER (PARTITION BY respondent ORDER BY ts DESC) AS rn, count(*) OVER (PARTITION BY respondent) AS n FROM gd WHERE type = 'D' AND mw IS NOT NULL)
SELECT respondent, max(ts) AS last_ts, avg(mw) FILTER (WHERE rn <= 168) AS mean,
  stddev_samp(mw) FILTER (WHERE rn <= 168) AS std, max(mw) FILTER (WHERE rn = 1) AS last,
  CASE WHEN max(n) >= 24 THEN (max(mw) FILTER (WHERE rn = 1) - max(mw) FILTER (WHERE rn = 24)) / 23 ELSE 0.0 END AS trend
FROM d GROUP BY respondent
