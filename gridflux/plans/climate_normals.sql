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
                             ORDER BY priority DESC, requested_at DESC, block_id DESC) = 1),
ddd AS (SELECT station_code, day, t_c, CASE WHEN t_c IS NOT NULL THEN greatest(18 - t_c, 0.0) END AS hdd,
  CASE WHEN t_c IS NOT NULL THEN greatest(t_c - 18, 0.0) END AS cdd
  FROM (SELECT station_code, ts::DATE AS day, (avg(temperature_2m) - 32) * 5 / 9 AS t_c FROM wx GROUP BY ALL))
SELECT station_code, month(day) AS month, dayofmonth(day) AS day_of_month, avg(hdd) AS normal_hdd,
  avg(cdd) AS normal_cdd, count(hdd) AS years FROM ddd GROUP BY ALL HAVING count(coalesce(hdd, cdd)) > 0
