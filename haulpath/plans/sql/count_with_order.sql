-- Shipments that carry an order number.
SELECT count(DISTINCT master_bol_id) AS shipments FROM bol_refs
WHERE reference_type = 'Order Number' AND reference_info IS NOT NULL
