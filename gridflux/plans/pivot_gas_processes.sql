WITH pg AS (SELECT duoarea, process, record_id, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mmcf,
    CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}') AND CAST(substr(period, 6, 2) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(substr(period, 1, 4) AS INT), CAST(substr(period, 6, 2) AS INT), 1) END AS month FROM gas_volumes)
SELECT duoarea, month, avg(CASE WHEN process = 'VRS' THEN mmcf END) AS vrs, avg(CASE WHEN process = 'VCS' THEN mmcf END) AS vcs, avg(CASE WHEN process = 'VIN' THEN mmcf END) AS vin, avg(CASE WHEN process = 'VEU' THEN mmcf END) AS veu, avg(CASE WHEN process = 'VGP' THEN mmcf END) AS vgp, avg(CASE WHEN process = 'VGL' THEN mmcf END) AS vgl FROM pg WHERE month IS NOT NULL AND mmcf IS NOT NULL GROUP BY duoarea, month
