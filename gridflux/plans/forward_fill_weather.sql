WITH hours AS (
  SELECT b.block_id, b.station_code, b.source, b.requested_at,
         CASE b.source WHEN 'forecast' THEN 3 WHEN 'recent' THEN 2 WHEN 'archive' THEN 1 ELSE 0 END AS priority,
         make_timestamp((b.start_s + i * b.interval_s) * 1000000) AS ts,
         b.temperature_2m[i + 1] AS temperature_2m,
         b.relative_humidity_2m[i + 1] AS relative_humidity_2m,
         b.wind_speed_10m[i + 1] AS wind_speed_10m
  FROM weather_blocks b, range(0, CAST(ceil((b.end_s - b.start_s) / b.interval_s) AS BIGINT)) r(i)
  WHERE b.interval_s > 0 AND b.end_s > b.start_s),
wx AS (
  SELECT station_code, ts, temperature_2m, relative_humidity_2m, wind_speed_10m, source, block_id
  FROM hours
  QUALIFY row_number() OVER (PARTITION BY station_code, ts
                             ORDER BY priority DESC, requested_at DESC, block_id DESC) = 1)
SELECT station_code, ts,
  last_value(temperature_2m IGNORE NULLS) OVER w AS temperature_2m,
  last_value(relative_humidity_2m IGNORE NULLS) OVER w AS relative_humidity_2m,
  last_value(wind_speed_10m IGNORE NULLS) OVER w AS wind_speed_10m
FROM wx WINDOW w AS (PARTITION BY station_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
