WITH vt AS (SELECT valid_day, published, forecast_model, region, sector, coalesce(value_bcf, 0.0) AS value_bcf, written_at
  FROM outlook_vintages QUALIFY row_number() OVER (PARTITION BY valid_day, published, forecast_model, region, sector
                                                  ORDER BY written_at DESC, row_id DESC) = 1)
SELECT valid_day, forecast_model, region, sector, published, value_bcf FROM vt
QUALIFY row_number() OVER (PARTITION BY valid_day, forecast_model, region, sector ORDER BY published DESC) = 1
