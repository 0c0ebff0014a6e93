-- On-time delivery rate per responsible carrier.
WITH e AS (
  SELECT * FROM status_events WHERE detail_code <> 'X6' AND master_bol_id IN (SELECT master_bol_id FROM bols)
), m AS (
  SELECT master_bol_id,
    max(CASE WHEN detail_code = 'AB' THEN actual_date END) AS appt,
    min(CASE WHEN detail_code = 'X1' THEN actual_date END) AS x1,
    min(CASE WHEN detail_code = 'CD' THEN actual_date END) AS cd
  FROM e GROUP BY master_bol_id
), d AS (
  SELECT master_bol_id, appt, CASE WHEN x1 IS NULL THEN cd WHEN cd IS NULL THEN x1 ELSE least(x1, cd) END AS delivered FROM m
), c AS (
  SELECT DISTINCT master_bol_id, carrier_id, scac FROM carriers WHERE carrier_type = 'Responsible'
)
SELECT c.carrier_id, c.scac, count(*) AS measured, count(*) FILTER (WHERE d.delivered <= d.appt) AS on_time,
  count(*) FILTER (WHERE d.delivered <= d.appt) / count(*) AS on_time_rate
FROM c JOIN d ON d.master_bol_id = c.master_bol_id
WHERE d.appt IS NOT NULL AND d.delivered IS NOT NULL
GROUP BY c.carrier_id, c.scac
