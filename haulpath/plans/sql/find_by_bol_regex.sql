-- Shipments whose BOL number matches STO followed by 2 to 5 digits, in full.
WITH p AS (SELECT master_bol_id, max(CASE WHEN reference_type = 'BOL' THEN reference_info END) AS bol_number FROM bol_refs GROUP BY master_bol_id)
SELECT master_bol_id, bol_number FROM p WHERE regexp_full_match(bol_number, 'STO[0-9]{2,5}')
ORDER BY master_bol_id LIMIT 100
