-- The twenty shipments with the most distinct status messages.
WITH e AS (
  SELECT * FROM status_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY last_updated_ts) = 1
)
SELECT master_bol_id, count(*) AS events, count(*) FILTER (WHERE detail_code = 'X6') AS x6_events,
  min(actual_date) AS first_event, max(actual_date) AS last_event
FROM e GROUP BY master_bol_id ORDER BY events DESC, master_bol_id LIMIT 20
