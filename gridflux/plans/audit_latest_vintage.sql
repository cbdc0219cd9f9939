WITH vt AS (SELECT valid_day, published, forecast_model, region, sector, coalesce(value_bcf, 0.0) AS value_bcf, written_at
  FROM outlook_vintages QUALIFY row_number() OVER (PARTITION BY valid_day, published, forecast_model, region, sector
                                                  ORDER BY written_at DESC, row_id DESC) = 1)
SELECT published, forecast_model, count(*) AS row_count, min(valid_day) AS first_day, max(valid_day) AS last_day,
  CAST(1680 AS BIGINT) AS expected_rows, count(*) = 1680 AS complete
FROM vt WHERE published = (SELECT max(published) FROM vt) GROUP BY ALL
