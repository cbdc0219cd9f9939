WITH reg AS (
  WITH gv AS (
    SELECT duoarea, process, month, mmcf, landed_at FROM (
      SELECT duoarea, process, record_id, landed_at, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mmcf,
             CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}')
                       AND CAST(substr(period, 6, 2) AS INT) BETWEEN 1 AND 12
                  THEN make_date(CAST(substr(period, 1, 4) AS INT), CAST(substr(period, 6, 2) AS INT), 1) END AS month
      FROM gas_volumes) p
    WHERE month IS NOT NULL AND mmcf IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY duoarea, process, month
                               ORDER BY landed_at DESC, record_id DESC) = 1),
  reg AS (
    SELECT a.region, g.month,
      sum(CASE WHEN g.process = 'VRS' THEN g.mmcf END) AS residential_mmcf,
      sum(CASE WHEN g.process = 'VCS' THEN g.mmcf END) AS commercial_mmcf,
      sum(CASE WHEN g.process = 'VIN' THEN g.mmcf END) AS industrial_mmcf
    FROM gv g JOIN area_states a ON a.duoarea = g.duoarea AND a.region IS NOT NULL
    WHERE g.process IN ('VRS', 'VCS', 'VIN') GROUP BY ALL)
  SELECT region, month, residential_mmcf, commercial_mmcf, industrial_mmcf,
    CASE WHEN residential_mmcf IS NULL AND commercial_mmcf IS NULL AND industrial_mmcf IS NULL THEN NULL
         ELSE coalesce(residential_mmcf, 0) + coalesce(commercial_mmcf, 0) + coalesce(industrial_mmcf, 0) END AS total_mmcf
  FROM reg),
l48 AS (SELECT month, sum(total_mmcf) AS l48_mmcf FROM reg GROUP BY month)
SELECT r.region, r.month, r.total_mmcf, l.l48_mmcf,
  CASE WHEN r.total_mmcf IS NULL OR l.l48_mmcf = 0 THEN NULL ELSE r.total_mmcf / l.l48_mmcf END AS share
FROM reg r JOIN l48 l USING (month)
