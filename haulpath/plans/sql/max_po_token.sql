-- Greatest single PO token per shipment.
WITH t AS (
  SELECT master_bol_id, unnest(string_split(regexp_replace(reference_info, '[ /|,]+', ',', 'g'), ',')) AS tok
  FROM bol_refs WHERE reference_type = 'PO Number' AND reference_info <> ''
)
SELECT master_bol_id, max(tok) AS max_po FROM t WHERE tok <> '' GROUP BY master_bol_id
