-- Typed weights of every shipment row.
SELECT master_bol_id, shipment_id, type AS shipment_type, status AS shipment_status,
  CASE WHEN regexp_matches(trim(actual_weight, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(actual_weight, E' \t\n\r') AS DOUBLE) END AS actual_weight,
  CASE WHEN regexp_matches(trim(planned_weight, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(planned_weight, E' \t\n\r') AS DOUBLE) END AS planned_weight,
  CASE WHEN regexp_matches(trim(ordered_weight, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(ordered_weight, E' \t\n\r') AS DOUBLE) END AS ordered_weight,
  CASE WHEN regexp_matches(trim(delivered_weight, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(delivered_weight, E' \t\n\r') AS DOUBLE) END AS delivered_weight
FROM shipments
