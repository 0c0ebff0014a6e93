-- Latest load time of the shipment headers.
SELECT max(last_updated_ts) AS last_loaded FROM bols
