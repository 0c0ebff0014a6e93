-- One row per distinct status message.
SELECT event_id, master_bol_id, detail_code, shipment_status_id, create_date, planned_date, appointment_date,
  actual_date, status_reason, status_reason_code, last_updated_ts
FROM status_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY last_updated_ts) = 1
