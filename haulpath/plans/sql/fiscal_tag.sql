-- Fiscal tags of each shipment's earliest drop date, from its current header.
WITH h AS (
  SELECT * FROM bols QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY last_updated_ts DESC) = 1
), d AS (
  SELECT master_bol_id,
    CAST(CASE WHEN regexp_matches(trim(drop_earliest, E' \t\n\r'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
      THEN TRY_CAST(replace(trim(drop_earliest, E' \t\n\r'), 'T', ' ') AS TIMESTAMP) END AS DATE) AS drop_date
  FROM h
)
SELECT d.master_bol_id, d.drop_date, f.fiscal_yr_id, f.fiscal_quarter, f.fiscal_period, f.fiscal_week
FROM d LEFT JOIN fiscal_days f ON f.date_date = d.drop_date
