WITH fm AS (
  SELECT respondent, region, fuel_type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, region, fuel_type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM fuel_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, fuel_type, ts
                             ORDER BY landed_at DESC, record_id DESC) = 1),
daily AS (
  SELECT s.respondent, s.fuel_type, s.day, coalesce(d.mwh, 0.0) AS mwh, coalesce(d.hours, 0) AS hours
  FROM (SELECT respondent, fuel_type, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT respondent, fuel_type, min(ts)::DATE::TIMESTAMP AS a, max(ts)::DATE::TIMESTAMP AS b
              FROM fm GROUP BY ALL)) s
  LEFT JOIN (SELECT respondent, fuel_type, ts::DATE AS day, coalesce(sum(mw), 0.0) AS mwh, count(mw) AS hours
             FROM fm GROUP BY ALL) d USING (respondent, fuel_type, day))
SELECT respondent, fuel_type, day, mwh, hours FROM daily
