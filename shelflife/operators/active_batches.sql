-- Shipments before their discard time with status and newest snapshot, at 2024-02-01 00:00 UTC.
WITH latest AS (
  SELECT batch_id, discount_percentage, discounted_price
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY calculated_at DESC, id DESC) AS rn
        FROM discount_events) r
  WHERE rn = 1
)
SELECT b.id AS batch_id, p.name AS product_name, p.category, p.buy_cost, p.optimal_price,
       b.quantity_received, b.quantity_remaining, b.received_at, b.discount_starts_at, b.discard_at,
       CASE WHEN TIMESTAMPTZ '2024-02-01 00:00:00+00' < b.discount_starts_at THEN 'fresh'
            WHEN b.discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
                 AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= b.discard_at THEN 'discounting'
            ELSE 'expired' END AS status,
       l.discount_percentage AS latest_discount_pct, l.discounted_price AS latest_discounted_price
FROM batches b
JOIN product_types p ON p.id = b.product_type_id
LEFT JOIN latest l ON l.batch_id = b.id
WHERE TIMESTAMPTZ '2024-02-01 00:00:00+00' < b.discard_at
