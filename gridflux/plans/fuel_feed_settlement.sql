WITH records AS (
  SELECT respondent, fuel_type, landed_at, CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN try_strptime(period, '%Y-%m-%dT%H') WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00') THEN try_strptime(period, '%Y-%m-%d %H:%M') END AS ts
  FROM fuel_records),
hours AS (
  SELECT w.region, w.ts, w.landed_at AS settled, min(r.landed_at) AS arrived
  FROM job_load_fuel_mix w JOIN records r ON r.ts = w.ts AND r.respondent IS NOT DISTINCT FROM w.respondent
    AND r.fuel_type IS NOT DISTINCT FROM w.fuel_type
  GROUP BY w.respondent, w.fuel_type, w.region, w.ts, w.landed_at)
SELECT region, CAST(d AS INT) AS holdback_days, count(*) AS series_hours,
       count(*) FILTER (arrived <= ts + to_hours(24 * d)) / count(*) AS arrived_share,
       count(*) FILTER (settled <= ts + to_hours(24 * d)) / count(*) AS settled_share
FROM hours, range(31) days(d) GROUP BY region, d
