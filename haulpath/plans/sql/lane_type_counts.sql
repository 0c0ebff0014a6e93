-- Distinct shipments per stop-type pair, responsible mode, status and owner.
WITH h AS (
  SELECT * FROM bols QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY last_updated_ts DESC) = 1
)
SELECT o.addr_type AS origin_type, d.addr_type AS dest_type, c.mode, h.status, h.owner,
  count(DISTINCT h.master_bol_id) AS shipments
FROM h
JOIN addresses o ON o.master_bol_id = h.master_bol_id AND o.shipment_addr_type = 'shipper'
JOIN addresses d ON d.master_bol_id = h.master_bol_id AND d.shipment_addr_type = 'consignee'
JOIN carriers c ON c.master_bol_id = h.master_bol_id AND c.carrier_type = 'Responsible'
WHERE h.owner IS NOT NULL
GROUP BY ALL
