-- First ten shipments whose direction is STO or IB.
WITH d AS (
  SELECT master_bol_id,
    max(CASE WHEN contains(reference_info, 'LH') THEN 'LH' WHEN contains(reference_info, 'IB') THEN 'IB'
             WHEN contains(reference_info, 'STO') THEN 'STO' END) AS direction
  FROM bol_refs WHERE reference_type = 'BOL' GROUP BY master_bol_id
)
SELECT * FROM d WHERE direction IN ('STO', 'IB') ORDER BY master_bol_id LIMIT 10
