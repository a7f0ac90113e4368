-- New shipment rows from valid deliveries, created at 2024-02-01 00:00 UTC.
SELECT DISTINCT d.id, d.product_type_id, d.quantity_received, d.quantity_received AS quantity_remaining,
       d.received_at,
       d.received_at + p.days_until_discard * INTERVAL '1 day' AS discard_at,
       d.received_at + p.days_until_start_of_discount * INTERVAL '1 day' AS discount_starts_at,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS created_at
FROM deliveries d JOIN product_types p ON p.id = d.product_type_id
WHERE d.received_at IS NOT NULL AND d.quantity_received > 0
  AND p.days_until_discard > p.days_until_start_of_discount AND p.days_until_start_of_discount >= 0
