WITH hours AS (
  SELECT b.block_id, b.station_code, b.source, b.requested_at,
         CASE b.source WHEN 'forecast' THEN 3 WHEN 'recent' THEN 2 WHEN 'archive' THEN 1 ELSE 0 END AS priority,
         make_timestamp((b.start_s + i * b.interval_s) * 1000000) AS ts,
         b.temperature_2m[i + 1] AS temperature_2m,
         b.relative_humidity_2m[i + 1] AS relative_humidity_2m,
         b.wind_speed_10m[i + 1] AS wind_speed_10m
  FROM weather_blocks b, range(0, CAST(ceil((b.end_s - b.start_s) / b.interval_s) AS BIGINT)) r(i)
  WHERE b.interval_s > 0 AND b.end_s > b.start_s),
hist AS (
  SELECT station_code, ts, temperature_2m, source FROM hours WHERE source IN ('archive', 'recent')
  QUALIFY row_number() OVER (PARTITION BY station_code, ts
                             ORDER BY priority DESC, requested_at DESC, block_id DESC) = 1),
fc AS (
  SELECT station_code, ts, temperature_2m, source FROM hours WHERE source = 'forecast'
  QUALIFY row_number() OVER (PARTITION BY station_code, ts
                             ORDER BY requested_at DESC, block_id DESC) = 1),
last_hist AS (SELECT station_code, max(ts) AS last_ts FROM hist GROUP BY station_code)
SELECT station_code, ts, temperature_2m, source FROM hist
UNION ALL
SELECT f.station_code, f.ts, f.temperature_2m, f.source
FROM fc f LEFT JOIN last_hist l USING (station_code)
WHERE l.last_ts IS NULL OR f.ts > l.last_ts
