WITH runs AS (SELECT CAST(unnest(generate_series(DATE '2025-06-24', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS published),
parsed AS (
  SELECT respondent, landed_at, record_id,
    CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H')
         WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts,
    CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw
  FROM fuel_records WHERE fuel_type = 'NG'),
known AS (
  SELECT r.published, p.respondent, p.ts, p.mw
  FROM runs r JOIN parsed p ON p.landed_at < r.published + INTERVAL 1 DAY
  WHERE p.ts IS NOT NULL AND CAST(p.ts AS DATE) <= r.published - 2
  QUALIFY row_number() OVER (PARTITION BY r.published, p.respondent, p.ts
                             ORDER BY p.landed_at DESC, p.record_id DESC) = 1),
vintages AS (
  SELECT CAST(ts AS DATE) AS day, published,
         CAST(round_even(sum(coalesce(mw, 0) * 0.0072), 0) AS BIGINT) AS mmcf
  FROM known GROUP BY ALL)
SELECT v.day, v.published, v.mmcf, v.mmcf - b.mmcf AS change_mmcf
FROM vintages v LEFT JOIN vintages b ON b.day = v.day AND b.published = v.published - 1
