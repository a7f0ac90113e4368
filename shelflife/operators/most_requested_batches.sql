-- The 10 shipment ids with the most distinct look-ups.
WITH c AS (
  SELECT batch_id, count(DISTINCT request_id) AS requests
  FROM price_requests WHERE batch_id > 0 GROUP BY batch_id
)
SELECT batch_id, requests, CAST(row_number() OVER (ORDER BY requests DESC, batch_id) AS INTEGER) AS rank
FROM c ORDER BY requests DESC, batch_id LIMIT 10
