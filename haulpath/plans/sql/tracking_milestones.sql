-- Key tracking times of known shipments from non-'X6' status messages.
WITH e AS (
  SELECT * FROM status_events
  WHERE detail_code <> 'X6' AND master_bol_id IN (SELECT master_bol_id FROM bols)
), m AS (
  SELECT master_bol_id,
    max(CASE WHEN detail_code = 'AA' THEN actual_date END) AS pickup_appt,
    max(CASE WHEN detail_code = 'AF' THEN actual_date END) AS actual_shipped,
    max(CASE WHEN detail_code = 'AB' THEN actual_date END) AS delivery_appt,
    min(CASE WHEN detail_code = 'X1' THEN actual_date END) AS drop_arrived,
    min(CASE WHEN detail_code = 'X3' THEN actual_date END) AS pickup_arrived,
    min(CASE WHEN detail_code = 'CD' THEN actual_date END) AS delivery_complete
  FROM e GROUP BY master_bol_id
)
SELECT *, CASE WHEN drop_arrived IS NULL THEN delivery_complete
               WHEN delivery_complete IS NULL THEN drop_arrived
               ELSE least(drop_arrived, delivery_complete) END AS actual_delivery
FROM m
