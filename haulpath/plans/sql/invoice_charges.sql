-- Charge lines of each invoice summed into independent buckets.
WITH l AS (
  SELECT *, CASE WHEN regexp_matches(trim(charge_amount, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(charge_amount, E' \t\n\r') AS DOUBLE) END AS amt
  FROM pricesheets WHERE total_amount IS NOT NULL
)
SELECT master_bol_id, queue, reason_code, invoice_number, invoice_date, invoice_weight, total_amount, settlement_total,
  max(extract_date) AS extract_date,
  coalesce(sum(CASE WHEN charge_type IN ('LINE_HAUL', 'ITEM') OR contains(lower(charge_description), 'linehaul') OR contains(lower(charge_description), 'fak') THEN amt END), 0) AS line_haul,
  coalesce(sum(CASE WHEN contains(charge_type, 'FUEL') OR contains(lower(charge_description), 'fuel') THEN amt END), 0) AS fuel,
  coalesce(sum(CASE WHEN charge_type = 'ACCESSORIAL' THEN amt END), 0) AS accessorial,
  coalesce(sum(CASE WHEN charge_type = 'DISCOUNT' THEN amt END), 0) AS discount,
  coalesce(sum(CASE WHEN charge_type = 'DEFICIT' THEN amt END), 0) AS deficit,
  max(CASE WHEN contains(lower(charge_description), 'yard') THEN TRUE END) AS yard_pull
FROM l
GROUP BY master_bol_id, queue, reason_code, invoice_number, invoice_date, invoice_weight, total_amount, settlement_total
