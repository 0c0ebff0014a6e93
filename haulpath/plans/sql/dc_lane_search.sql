-- Fiscal-2025 truckload shipments whose DC-to-DC plant label contains 'ga', ignoring case.
WITH tl AS (SELECT DISTINCT master_bol_id FROM carriers WHERE mode = 'Truckload'),
pl AS (
  SELECT DISTINCT a.master_bol_id, a.shipment_addr_type AS role, coalesce(s.c2_plant_id, '-') AS plant_id
  FROM addresses a LEFT JOIN sites s ON s.c1 = a.name
  WHERE a.shipment_addr_type IN ('shipper', 'consignee') AND a.master_bol_id IN (SELECT master_bol_id FROM tl)
),
h AS (
  SELECT * FROM bols QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY last_updated_ts DESC) = 1
),
ft AS (
  SELECT h.master_bol_id, f.fiscal_yr_id FROM h LEFT JOIN fiscal_days f ON f.date_date = CAST(
    CASE WHEN regexp_matches(trim(drop_earliest, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
    THEN TRY_CAST(replace(trim(drop_earliest, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS DATE)
)
SELECT DISTINCT o.master_bol_id, o.plant_id || '-' || d.plant_id AS dc_to_dc
FROM pl o JOIN pl d ON d.master_bol_id = o.master_bol_id AND d.role = 'consignee'
JOIN ft ON ft.master_bol_id = o.master_bol_id
WHERE o.role = 'shipper' AND ft.fiscal_yr_id = 2025 AND contains(lower(o.plant_id || '-' || d.plant_id), 'ga')
ORDER BY 1, 2 LIMIT 200
