WITH gd AS (
  WITH gd AS (
    SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM (
      SELECT respondent, respondent_name, type, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS mw,
             landed_at, record_id FROM demand_records) p
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY respondent, type, ts
                               ORDER BY landed_at ASC, record_id ASC) = 1)
  SELECT respondent, respondent_name, type, ts, mw, landed_at, record_id FROM gd),
daily AS (SELECT respondent, type, CAST(ts AS DATE) AS day, coalesce(sum(mw), 0) AS total
          FROM gd WHERE type IN ('D', 'DF') GROUP BY ALL),
hist AS (SELECT respondent, total,
           row_number() OVER (PARTITION BY respondent ORDER BY day DESC) AS rn,
           count(*) OVER (PARTITION BY respondent) AS days
         FROM daily WHERE type = 'D' AND day < DATE '2025-06-24'),
hs AS (SELECT respondent, avg(total) FILTER (WHERE rn <= 30) AS hist_mean,
         stddev_samp(total) FILTER (WHERE rn <= 30) AS hist_std, max(days) AS days
       FROM hist GROUP BY respondent),
fc AS (SELECT respondent, avg(total) AS fc_mean, stddev_samp(total) AS fc_std
       FROM daily WHERE type = 'DF' AND day >= DATE '2025-06-24' GROUP BY respondent)
SELECT hs.respondent, hs.hist_mean, hs.hist_std, fc.fc_mean, fc.fc_std, fc.fc_std <= 0.05 AS flat
FROM hs LEFT JOIN fc USING (respondent) WHERE hs.days > 30
