-- Shipper stops whose location code, name or ZIP contains 'thorn'.
SELECT DISTINCT master_bol_id, location_code, name, postal_code FROM addresses
WHERE shipment_addr_type = 'shipper'
  AND (coalesce(contains(lower(location_code), 'thorn'), FALSE) OR coalesce(contains(lower(name), 'thorn'), FALSE)
       OR coalesce(contains(lower(postal_code), 'thorn'), FALSE))
