-- Hours from shipped to actual delivery, to one decimal.
WITH e AS (
  SELECT * FROM status_events
  WHERE detail_code <> 'X6' AND master_bol_id IN (SELECT master_bol_id FROM bols)
), m AS (
  SELECT master_bol_id,
    max(CASE WHEN detail_code = 'AF' THEN actual_date END) AS actual_shipped,
    min(CASE WHEN detail_code = 'X1' THEN actual_date END) AS x1,
    min(CASE WHEN detail_code = 'CD' THEN actual_date END) AS cd
  FROM e GROUP BY master_bol_id
), t AS (
  SELECT master_bol_id, actual_shipped,
    CASE WHEN x1 IS NULL THEN cd WHEN cd IS NULL THEN x1 ELSE least(x1, cd) END AS actual_delivery
  FROM m
)
SELECT master_bol_id, actual_shipped, actual_delivery,
  CAST(round(CAST(date_diff('second', date_trunc('second', actual_shipped), date_trunc('second', actual_delivery)) AS DECIMAL(20, 0)) / 3600, 1) AS DOUBLE) AS transit_hours
FROM t WHERE actual_shipped IS NOT NULL AND actual_delivery IS NOT NULL
