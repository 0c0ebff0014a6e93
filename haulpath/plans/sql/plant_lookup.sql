-- Consignee DC of each truckload shipment, matched by facility name.
SELECT DISTINCT a.master_bol_id,
  coalesce(s.c2, 'No DC') AS dc_name, coalesce(s.c3, 'No Mrkt') AS market, coalesce(s.c2_plant_id, '-') AS plant_id,
  coalesce(s.c2_org, '-') AS business, coalesce(s.xd_flag, '-') AS xd_flag
FROM addresses a LEFT JOIN sites s ON s.c1 = a.name
WHERE a.shipment_addr_type = 'consignee'
  AND a.master_bol_id IN (SELECT master_bol_id FROM carriers WHERE mode = 'Truckload')
