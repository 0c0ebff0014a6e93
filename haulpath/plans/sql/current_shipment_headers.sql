-- Newest version of each shipment header with its text times parsed.
WITH h AS (
  SELECT * FROM bols QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY last_updated_ts DESC) = 1
), p AS (
  SELECT master_bol_id, status, owner,
    CASE WHEN regexp_matches(trim(created_date_timestamp, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$') THEN TRY_CAST(replace(trim(created_date_timestamp, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS created_ts,
    CASE WHEN regexp_matches(trim(updated_date_timestamp, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$') THEN TRY_CAST(replace(trim(updated_date_timestamp, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS updated_ts,
    CASE WHEN regexp_matches(trim(pickup_earliest, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$') THEN TRY_CAST(replace(trim(pickup_earliest, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS pickup_earliest_ts,
    CASE WHEN regexp_matches(trim(pickup_latest, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$') THEN TRY_CAST(replace(trim(pickup_latest, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS pickup_latest_ts,
    CASE WHEN regexp_matches(trim(drop_earliest, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$') THEN TRY_CAST(replace(trim(drop_earliest, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS drop_earliest_ts,
    CASE WHEN regexp_matches(trim(drop_latest, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$') THEN TRY_CAST(replace(trim(drop_latest, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS drop_latest_ts,
    last_updated_ts
  FROM h
)
SELECT master_bol_id, status, owner, created_ts, updated_ts, pickup_earliest_ts, pickup_latest_ts, drop_earliest_ts,
  drop_latest_ts, CAST(drop_earliest_ts AS DATE) AS report_dt, last_updated_ts
FROM p
