WITH gd AS (
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
    SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
           landed_at, record_id FROM demand_records) p
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                             ORDER BY landed_at ASC, record_id ASC) = 1),
d AS (SELECT respondent, ts, mw, row_number() OVER (PARTITION BY respondent ORDER BY ts) - 1 AS pos, count(*) OVER (PARTITION BY respondent) AS n FROM gd WHERE type = 'D' AND mw IS NOT NULL),
s AS (SELECT respondent, max(n) AS n, max(ts) AS last_ts FROM d GROUP BY respondent),
hz AS (SELECT respondent, n, last_ts, unnest(range(0, 48)) AS h FROM s),
c AS (SELECT hz.respondent, hz.h, k, hz.n - k * 24 + hz.h AS pos FROM hz, range(1, 4) r(k)
        WHERE k <= hz.n // 24 AND hz.n - k * 24 + hz.h >= 0 AND hz.n - k * 24 + hz.h < hz.n),
cw AS (SELECT c.respondent, c.h, d.mw, [0.5, 0.3, 0.2][row_number() OVER (PARTITION BY c.respondent, c.h ORDER BY c.k)] AS wt
         FROM c JOIN d USING (respondent, pos)),
b AS (SELECT respondent, h, sum(wt * mw) / sum(wt) AS f FROM cw GROUP BY ALL)
SELECT hz.respondent, CAST(hz.h AS INT) AS h, hz.last_ts + (hz.h + 1) * INTERVAL 1 HOUR AS ts,
  coalesce(b.f, d.mw) AS forecast
FROM hz LEFT JOIN b USING (respondent, h) LEFT JOIN d ON d.respondent = hz.respondent AND d.pos = hz.h % hz.n
