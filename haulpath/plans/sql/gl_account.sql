-- Greatest ledger account over all invoices of a shipment.
WITH lk AS (
  SELECT invoice_number, invoice_gl FROM charge_feed WHERE invoice_number IS NOT NULL AND invoice_gl IS NOT NULL
), inv AS (
  SELECT DISTINCT master_bol_id, invoice_number FROM pricesheets WHERE invoice_number IS NOT NULL
)
SELECT inv.master_bol_id, max(lk.invoice_gl) AS invoice_gl
FROM inv LEFT JOIN lk ON lk.invoice_number = inv.invoice_number
GROUP BY inv.master_bol_id
