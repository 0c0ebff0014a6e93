-- Shipped linehaul shipments with no responsible-carrier mode, per year, origin state and mode.
WITH e AS (
  SELECT * FROM status_events WHERE detail_code <> 'X6' AND master_bol_id IN (SELECT master_bol_id FROM bols)
), s AS (
  SELECT master_bol_id, max(CASE WHEN detail_code = 'AF' THEN actual_date END) AS shipped FROM e GROUP BY master_bol_id
), b AS (
  SELECT master_bol_id, max(CASE WHEN reference_type = 'BOL' THEN reference_info END) AS bol_number FROM bol_refs GROUP BY master_bol_id
)
SELECT strftime(s.shipped, '%Y') AS ship_year, a.state_province AS origin_state, c.mode, count(DISTINCT s.master_bol_id) AS shipments
FROM s JOIN b ON b.master_bol_id = s.master_bol_id
JOIN addresses a ON a.master_bol_id = s.master_bol_id AND a.shipment_addr_type = 'shipper'
JOIN carriers c ON c.master_bol_id = s.master_bol_id AND c.carrier_type = 'Responsible'
WHERE s.shipped IS NOT NULL AND contains(b.bol_number, 'LH') AND c.mode IS NULL
GROUP BY ALL
