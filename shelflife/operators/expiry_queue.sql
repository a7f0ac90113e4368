-- Active shipments by nearest discard time with the time left, at 2024-02-01 00:00 UTC.
SELECT b.id AS batch_id, p.name AS product_name, p.category, b.quantity_remaining, b.discard_at,
       b.discard_at - TIMESTAMPTZ '2024-02-01 00:00:00+00' AS time_remaining
FROM batches b JOIN product_types p ON p.id = b.product_type_id
WHERE TIMESTAMPTZ '2024-02-01 00:00:00+00' < b.discard_at
ORDER BY b.discard_at, b.id
