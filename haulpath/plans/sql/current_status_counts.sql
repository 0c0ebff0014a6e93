-- Shipments per current status and owner.
WITH h AS (
  SELECT * FROM bols QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY last_updated_ts DESC) = 1
)
SELECT status, owner, count(DISTINCT master_bol_id) AS shipments FROM h GROUP BY status, owner
