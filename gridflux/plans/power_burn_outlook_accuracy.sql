WITH actual AS (
  SELECT lower(region) AS region, CAST(ts AS DATE) AS valid_day,
         round_even(sum(coalesce(mw, 0) * 0.0072), 3) / 1000 AS actual
  FROM job_load_fuel_mix WHERE fuel_type = 'NG' GROUP BY ALL
  UNION ALL
  SELECT 'l48', CAST(ts AS DATE), round_even(sum(coalesce(mw, 0) * 0.0072), 0) / 1000
  FROM job_load_fuel_mix WHERE fuel_type = 'NG' GROUP BY ALL),
scored AS (
  SELECT v.forecast_model, v.region, CAST(v.valid_day - v.published AS INT) AS lead_days,
         v.value_bcf - a.actual AS error, a.actual
  FROM job_publish_outlook_vintage v JOIN actual a USING (region, valid_day)
  WHERE v.sector = 'power_burn')
SELECT forecast_model, region, lead_days, count(*) AS days, avg(error) AS bias_bcf, avg(abs(error)) AS mae_bcf,
       100 * avg(abs(error) / actual) FILTER (actual > 0) AS mape
FROM scored GROUP BY ALL
