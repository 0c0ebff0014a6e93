-- Shipped shipments per month and origin name for origins in cities containing 'brook' or 'haven'.
WITH e AS (
  SELECT * FROM status_events WHERE detail_code <> 'X6' AND master_bol_id IN (SELECT master_bol_id FROM bols)
), s AS (
  SELECT master_bol_id, max(CASE WHEN detail_code = 'AF' THEN actual_date END) AS shipped FROM e GROUP BY master_bol_id
)
SELECT strftime(s.shipped, '%Y/%m') AS ship_month, a.name AS origin_name, count(DISTINCT a.master_bol_id) AS shipments
FROM addresses a JOIN s ON s.master_bol_id = a.master_bol_id
WHERE a.shipment_addr_type = 'shipper' AND s.shipped IS NOT NULL
  AND (coalesce(contains(lower(a.city), 'brook'), FALSE) OR coalesce(contains(lower(a.city), 'haven'), FALSE))
GROUP BY ALL
