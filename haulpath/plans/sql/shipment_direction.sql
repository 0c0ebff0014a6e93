-- Direction of each shipment from its BOL references; STO > LH > IB.
SELECT master_bol_id,
  max(CASE WHEN contains(reference_info, 'LH') THEN 'LH' WHEN contains(reference_info, 'IB') THEN 'IB'
           WHEN contains(reference_info, 'STO') THEN 'STO' END) AS direction
FROM bol_refs WHERE reference_type = 'BOL' GROUP BY master_bol_id
