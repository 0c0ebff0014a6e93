-- Distinct reason codes on shipped and arrived-at-drop messages.
SELECT DISTINCT master_bol_id,
  CASE WHEN detail_code = 'AF' THEN 'pickup' ELSE 'delivery' END AS stage,
  status_reason_code AS reason_code
FROM status_events WHERE detail_code IN ('AF', 'X1')
