-- Every shipment's events in time order.
SELECT id AS batch_id, received_at AS event_at, 'received' AS event_type, NULL::BIGINT AS ref_id,
       NULL::DECIMAL(10,2) AS price, NULL::INTEGER AS units FROM batches
UNION ALL
SELECT id, discount_starts_at, 'discount_start', NULL, NULL, NULL FROM batches
WHERE discount_starts_at IS NOT NULL
UNION ALL
SELECT id, discard_at, 'discard', NULL, NULL, NULL FROM batches
UNION ALL
SELECT DISTINCT e.batch_id, e.calculated_at, 'snapshot', e.id, e.discounted_price, NULL
FROM discount_events e WHERE e.batch_id IN (SELECT id FROM batches)
UNION ALL
SELECT d.batch_id, d.disposed_at, 'disposal', d.id, NULL, d.quantity_disposed
FROM disposal_log d WHERE d.batch_id IN (SELECT id FROM batches)
