-- Reporting DC and cost centre of each consignee location.
SELECT DISTINCT a.master_bol_id, s.dc_report, s.cc_report
FROM addresses a JOIN sites s ON s.loc_code = a.location_code
WHERE a.shipment_addr_type = 'consignee' AND a.location_code IS NOT NULL
