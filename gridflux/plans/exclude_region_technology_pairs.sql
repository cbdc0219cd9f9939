WITH cap AS (
  WITH cap AS (
    SELECT respondent, region, technology, reported_at, capacity_mw FROM (
      SELECT respondent, reported_at, capacity_mw, received_at, report_id,
        CASE WHEN length(upper(trim(region_label))) = 3 THEN coalesce(
          (SELECT min(r) FROM (VALUES ('ALDER'),('BRISK'),('CORAL'),('DUNMORE'),('EMBER'),('FALLOW'),('GRANITE'),
            ('HARBOR'),('IVORY'),('JUNIPER'),('KESTREL'),('LUMEN'),('MARLOW')) v(r)
           WHERE starts_with(r, upper(trim(region_label)))), upper(trim(region_label)))
          ELSE upper(trim(region_label)) END AS region,
        CASE lower(trim(technology))
          WHEN 'natural gas' THEN 'Natural_Gas' WHEN 'naturalgas' THEN 'Natural_Gas' WHEN 'ng' THEN 'Natural_Gas'
          WHEN 'hydro' THEN 'Hydroelectric' WHEN 'pumped storage' THEN 'Pumped_Storage'
          WHEN 'solar pv' THEN 'Solar' WHEN 'solar batteries' THEN 'Solar_Batteries'
          WHEN 'solar+storage' THEN 'Solar_Batteries' WHEN 'onshore wind' THEN 'Wind'
          WHEN 'battery' THEN 'Batteries' WHEN 'wood/biomass' THEN 'Biomass' WHEN 'petroleum' THEN 'Oil'
          WHEN 'other sources' THEN 'Other'
          WHEN 'natural_gas' THEN 'Natural_Gas' WHEN 'coal' THEN 'Coal' WHEN 'nuclear' THEN 'Nuclear'
          WHEN 'hydroelectric' THEN 'Hydroelectric' WHEN 'pumped_storage' THEN 'Pumped_Storage'
          WHEN 'solar' THEN 'Solar' WHEN 'solar_batteries' THEN 'Solar_Batteries' WHEN 'wind' THEN 'Wind'
          WHEN 'batteries' THEN 'Batteries' WHEN 'biomass' THEN 'Biomass' WHEN 'geothermal' THEN 'Geothermal'
          WHEN 'oil' THEN 'Oil' WHEN 'other' THEN 'Other' ELSE technology END AS technology
      FROM capacity_reports) p
    QUALIFY row_number() OVER (PARTITION BY respondent, technology, reported_at
                               ORDER BY received_at DESC, report_id DESC) = 1)
  SELECT respondent, region, technology, reported_at, capacity_mw FROM cap)
SELECT respondent, region, technology, reported_at, capacity_mw FROM cap
WHERE NOT coalesce((region = 'LUMEN' AND technology = 'Wind') OR (region = 'ALDER' AND technology = 'Coal')
                   OR (region = 'CORAL' AND technology = 'Nuclear'), false)
