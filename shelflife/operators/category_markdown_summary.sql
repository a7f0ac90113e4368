-- Per category over the current deals at 2024-02-01 00:00 UTC.
WITH latest AS (
  SELECT batch_id, discount_percentage
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY calculated_at DESC, id DESC) AS rn
        FROM discount_events) r
  WHERE rn = 1
)
SELECT p.category, count(*) AS deals, CAST(sum(b.quantity_remaining) AS BIGINT) AS units,
       avg(l.discount_percentage)::DOUBLE AS avg_discount_pct, max(l.discount_percentage) AS max_discount_pct
FROM batches b JOIN product_types p ON p.id = b.product_type_id JOIN latest l ON l.batch_id = b.id
WHERE b.discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= b.discard_at AND b.quantity_remaining > 0
GROUP BY p.category
