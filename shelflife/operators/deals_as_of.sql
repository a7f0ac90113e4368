-- Current deals as they stood at 2024-01-15 00:00 UTC, from snapshots calculated by then.
WITH latest AS (
  SELECT batch_id, discount_percentage, discounted_price, calculated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY calculated_at DESC, id DESC) AS rn
        FROM discount_events WHERE calculated_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00') r
  WHERE rn = 1
)
SELECT b.id AS batch_id, p.name AS product_name, p.category, p.optimal_price, p.buy_cost,
       CAST(round(p.buy_cost * 1.08, 2) AS DECIMAL(10,2)) AS price_floor,
       b.quantity_remaining, b.discount_starts_at, b.discard_at,
       l.discount_percentage AS current_discount_pct, l.discounted_price AS current_price,
       l.calculated_at AS last_calculated_at
FROM batches b JOIN product_types p ON p.id = b.product_type_id JOIN latest l ON l.batch_id = b.id
WHERE b.discount_starts_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00'
  AND TIMESTAMPTZ '2024-01-15 00:00:00+00' <= b.discard_at AND b.quantity_remaining > 0
