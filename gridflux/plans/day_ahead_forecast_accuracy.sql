WITH scored AS (
  SELECT a.respondent, a.ts, a.d_mw AS demand, a.df_mw AS forecast, b.d_mw AS naive
  FROM job_align_demand_types a JOIN job_align_demand_types b
    ON b.respondent = a.respondent AND b.ts = a.ts - INTERVAL 24 HOUR
  WHERE a.d_mw IS NOT NULL AND a.df_mw IS NOT NULL AND b.d_mw IS NOT NULL),
months AS (
  SELECT respondent, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS hours,
         avg(forecast - demand) AS bias_mw, avg(abs(forecast - demand)) AS mae_mw,
         100 * avg(abs(forecast - demand) / abs(demand)) FILTER (demand <> 0) AS mape,
         avg(abs(naive - demand)) AS naive_mae_mw
  FROM scored GROUP BY ALL)
SELECT *, CASE WHEN naive_mae_mw <> 0 THEN 1 - mae_mw / naive_mae_mw END AS skill FROM months
