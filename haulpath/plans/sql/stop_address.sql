-- Consignee stops with signed decimal coordinates.
WITH s AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(lat_degrees, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(lat_degrees, E' \t\n\r') AS DOUBLE) / 1000000.0 END AS la,
    CASE WHEN regexp_matches(trim(long_degrees, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(long_degrees, E' \t\n\r') AS DOUBLE) / 1000000.0 END AS lo
  FROM addresses WHERE shipment_addr_type = 'consignee'
)
SELECT master_bol_id, location_code, name, address_line_1, address_line_2, city, state_province AS state,
  postal_code, country_code,
  CASE WHEN lat_direction = 'S' THEN -la ELSE la END AS lat,
  CASE WHEN long_direction = 'W' THEN -lo ELSE lo END AS lng
FROM s
