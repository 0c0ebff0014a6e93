-- One row of reference numbers per shipment.
SELECT master_bol_id,
  max(CASE WHEN reference_type = 'BOL' THEN reference_info END) AS bol_number,
  max(CASE WHEN reference_type = 'PRO' THEN reference_info END) AS pro_number,
  max(CASE WHEN reference_type = 'SAP BOL' THEN reference_info END) AS sap_bol,
  max(CASE WHEN reference_type = 'Shipment Number' THEN reference_info END) AS shipment_number,
  max(CASE WHEN reference_type = 'Order Number' THEN reference_info END) AS order_number,
  max(CASE WHEN reference_type = 'Load Number' THEN reference_info END) AS load_number,
  max(CASE WHEN reference_type = 'Spot Quote Carrier' THEN reference_info END) AS spot_quote_carrier,
  coalesce(string_agg(CASE WHEN reference_type = 'PO Number' THEN regexp_replace(reference_info, '[ /|,]+', ',', 'g') END, ', '
    ORDER BY CASE WHEN reference_type = 'PO Number' THEN regexp_replace(reference_info, '[ /|,]+', ',', 'g') END), '') AS po_numbers,
  max(CASE WHEN reference_type = 'PO Number' AND contains(lower(reference_info), 'overflow') THEN 'true' END) AS overflow
FROM bol_refs GROUP BY master_bol_id
