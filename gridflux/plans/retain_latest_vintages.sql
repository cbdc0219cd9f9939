WITH vt AS (SELECT valid_day, published, forecast_model, region, sector, coalesce(value_bcf, 0.0) AS value_bcf, written_at
  FROM outlook_vintages QUALIFY row_number() OVER (PARTITION BY valid_day, published, forecast_model, region, sector
                                                  ORDER BY written_at DESC, row_id DESC) = 1)
SELECT valid_day, published, forecast_model, region, sector, value_bcf FROM vt
WHERE published IN (SELECT DISTINCT published FROM vt ORDER BY published DESC LIMIT 2)
