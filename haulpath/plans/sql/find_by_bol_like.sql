-- Shipments whose BOL number contains CANCEL, starts with X- or equals LH12.
WITH p AS (SELECT master_bol_id, max(CASE WHEN reference_type = 'BOL' THEN reference_info END) AS bol_number FROM bol_refs GROUP BY master_bol_id)
SELECT master_bol_id, bol_number FROM p
WHERE contains(bol_number, 'CANCEL') OR starts_with(bol_number, 'X-') OR bol_number = 'LH12'
ORDER BY master_bol_id LIMIT 100
