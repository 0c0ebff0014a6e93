-- Carrier rows marked exactly 'Responsible', service days and miles typed.
SELECT master_bol_id, carrier_id, carrier_name, scac, mode, service,
  CASE WHEN regexp_matches(trim(service_days, E' \t\n\r'), '^[+-]?\d+$') THEN TRY_CAST(trim(service_days, E' \t\n\r') AS INTEGER) END AS service_days,
  CASE WHEN regexp_matches(trim(distance, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(distance, E' \t\n\r') AS DOUBLE) END AS distance_miles,
  mc_number, us_dot
FROM carriers
WHERE carrier_type = 'Responsible'
