WITH gv AS (
  SELECT duoarea, process, month, mmcf, landed_at FROM (
    SELECT duoarea, process, record_id, landed_at, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mmcf,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}')
                     AND CAST(substr(period, 6, 2) AS INT) BETWEEN 1 AND 12
                THEN make_date(CAST(substr(period, 1, 4) AS INT), CAST(substr(period, 6, 2) AS INT), 1) END AS month
    FROM gas_volumes) p
  WHERE month IS NOT NULL AND mmcf IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY duoarea, process, month
                             ORDER BY landed_at DESC, record_id DESC) = 1)
SELECT duoarea, process, month, mmcf, landed_at FROM gv
