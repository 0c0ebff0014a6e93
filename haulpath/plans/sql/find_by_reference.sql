-- Shipments where 'rtn' appears in the PRO, PO, SAP BOL or order number.
WITH p AS (
  SELECT master_bol_id,
    max(CASE WHEN reference_type = 'PRO' THEN reference_info END) AS pro_number,
    coalesce(string_agg(CASE WHEN reference_type = 'PO Number' THEN regexp_replace(reference_info, '[ /|,]+', ',', 'g') END, ', '
      ORDER BY CASE WHEN reference_type = 'PO Number' THEN regexp_replace(reference_info, '[ /|,]+', ',', 'g') END), '') AS po_numbers,
    max(CASE WHEN reference_type = 'SAP BOL' THEN reference_info END) AS sap_bol,
    max(CASE WHEN reference_type = 'Order Number' THEN reference_info END) AS order_number
  FROM bol_refs GROUP BY master_bol_id
)
SELECT * FROM p
WHERE coalesce(contains(lower(pro_number), 'rtn'), FALSE) OR coalesce(contains(lower(po_numbers), 'rtn'), FALSE)
   OR coalesce(contains(lower(sap_bol), 'rtn'), FALSE) OR coalesce(contains(lower(order_number), 'rtn'), FALSE)
ORDER BY master_bol_id LIMIT 100
