WITH reported AS (
  SELECT region, month, sum(mmcf) AS reported_mmcf
  FROM job_load_gas_volumes JOIN area_states USING (duoarea)
  WHERE process = 'VEU' AND region IS NOT NULL GROUP BY ALL),
output AS (
  SELECT region, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT CAST(ts AS DATE)) AS days,
         sum(mw) AS ng_mwh
  FROM job_load_fuel_mix WHERE fuel_type = 'NG' AND mw IS NOT NULL GROUP BY ALL)
SELECT region, month, coalesce(days, 0) AS days, reported_mmcf, ng_mwh, ng_mwh * 0.0072 AS estimated_mmcf,
       CASE WHEN ng_mwh > 0 THEN reported_mmcf / ng_mwh END AS mmcf_per_mwh
FROM reported FULL JOIN output USING (region, month)
