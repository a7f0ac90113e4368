-- Distinct snapshots of the requested (positive) shipment ids, oldest first.
SELECT DISTINCT e.id, e.batch_id, e.discount_percentage, e.discounted_price, e.calculated_at
FROM discount_events e
WHERE e.batch_id IN (SELECT batch_id FROM history_requests WHERE batch_id > 0)
ORDER BY e.batch_id, e.calculated_at, e.id
