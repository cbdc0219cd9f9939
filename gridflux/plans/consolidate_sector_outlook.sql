WITH vt AS (SELECT valid_day, published, forecast_model, region, sector, coalesce(value_bcf, 0.0) AS value_bcf, written_at
  FROM outlook_vintages QUALIFY row_number() OVER (PARTITION BY valid_day, published, forecast_model, region, sector
                                                  ORDER BY written_at DESC, row_id DESC) = 1),
r AS (SELECT valid_day, sector, region, value_bcf FROM vt WHERE forecast_model = 'hybrid'
     AND sector IN ('residential', 'commercial', 'industrial') AND region <> 'l48'
     AND published = (SELECT max(published) FROM vt WHERE forecast_model = 'hybrid'))
SELECT valid_day, sector, region, value_bcf FROM r
UNION ALL SELECT valid_day, sector, NULL, sum(value_bcf) FROM r GROUP BY ALL
UNION ALL SELECT valid_day, NULL, NULL, sum(value_bcf) FROM r GROUP BY ALL
