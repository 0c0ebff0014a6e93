-- Lateness of distinct status messages per status code and event day.
WITH e AS (
  SELECT * FROM status_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY last_updated_ts) = 1
), l AS (
  SELECT detail_code, CAST(actual_date AS DATE) AS event_day, date_diff('second', actual_date, last_updated_ts) AS lag
  FROM e WHERE actual_date IS NOT NULL
)
SELECT detail_code, event_day, count(*) AS events, count(*) FILTER (WHERE lag > 86400) AS late_events,
  max(lag) / 3600.0 AS max_lag_hours
FROM l GROUP BY detail_code, event_day
