-- Shipments in their window with stock and no snapshot at all, at 2024-02-01 00:00 UTC.
SELECT b.id AS batch_id, p.name AS product_name, p.category, b.quantity_remaining,
       b.discount_starts_at, b.discard_at
FROM batches b JOIN product_types p ON p.id = b.product_type_id
WHERE b.discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= b.discard_at AND b.quantity_remaining > 0
  AND NOT EXISTS (SELECT 1 FROM discount_events e WHERE e.batch_id = b.id)
