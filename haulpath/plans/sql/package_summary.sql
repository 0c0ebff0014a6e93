-- Per shipment, count, weights and dimensions of packages with a real weight.
WITH p AS (
  SELECT master_bol_id, unnest(packages) AS pk FROM shipments
), k AS (
  SELECT master_bol_id,
    CASE WHEN regexp_matches(trim(pk.actual_weight, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(pk.actual_weight, E' \t\n\r') AS DOUBLE) END AS aw,
    CASE WHEN regexp_matches(trim(pk.planned_weight, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(pk.planned_weight, E' \t\n\r') AS DOUBLE) END AS pw,
    CASE WHEN regexp_matches(trim(pk.width, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(pk.width, E' \t\n\r') AS DOUBLE) END AS w,
    CASE WHEN regexp_matches(trim(pk.length, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(pk.length, E' \t\n\r') AS DOUBLE) END AS l,
    CASE WHEN regexp_matches(trim(pk.height, E' \t\n\r'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(pk.height, E' \t\n\r') AS DOUBLE) END AS h
  FROM p WHERE pk IS NOT NULL AND pk.actual_weight IS NOT NULL AND pk.actual_weight <> '0'
)
SELECT master_bol_id, count(*) AS package_count, sum(aw) AS total_actual_weight, sum(pw) AS total_planned_weight,
  avg(w) AS avg_width, avg(l) AS avg_length, avg(h) AS avg_height, sum(w * l * h) AS total_volume
FROM k GROUP BY master_bol_id
