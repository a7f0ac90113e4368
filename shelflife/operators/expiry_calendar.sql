-- Shipments with stock reaching discard per UTC day and category over 14 days from 2024-02-01.
SELECT CAST(b.discard_at AS DATE) AS discard_date, p.category, count(*) AS batches,
       CAST(sum(b.quantity_remaining) AS BIGINT) AS units
FROM batches b JOIN product_types p ON p.id = b.product_type_id
WHERE TIMESTAMPTZ '2024-02-01 00:00:00+00' < b.discard_at
  AND b.discard_at < TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND b.quantity_remaining > 0
GROUP BY 1, 2
