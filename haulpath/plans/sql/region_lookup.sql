-- Region and division of each consignee state.
WITH st AS (SELECT DISTINCT state, region, division FROM sites)
SELECT DISTINCT a.master_bol_id, a.state_province AS state,
  coalesce(st.region, 'No Region') AS region, coalesce(st.division, 'No Division') AS division
FROM addresses a LEFT JOIN st ON st.state = a.state_province
WHERE a.shipment_addr_type = 'consignee'
