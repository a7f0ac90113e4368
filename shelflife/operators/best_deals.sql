-- Current deals with seconds until discard, largest stored discount first, at 2024-02-01 00:00 UTC.
WITH latest AS (
  SELECT batch_id, discount_percentage, discounted_price, calculated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY calculated_at DESC, id DESC) AS rn
        FROM discount_events) r
  WHERE rn = 1
), deals AS (
  SELECT b.id AS batch_id, p.name AS product_name, p.category, p.optimal_price, p.buy_cost,
         CAST(round(p.buy_cost * 1.08, 2) AS DECIMAL(10,2)) AS price_floor,
         b.quantity_remaining, b.discount_starts_at, b.discard_at,
         l.discount_percentage AS current_discount_pct, l.discounted_price AS current_price,
         l.calculated_at AS last_calculated_at,
         epoch_us(b.discard_at) - epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') AS d
  FROM batches b
  JOIN product_types p ON p.id = b.product_type_id
  JOIN latest l ON l.batch_id = b.id
  WHERE b.discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
    AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= b.discard_at
    AND b.quantity_remaining > 0
)
SELECT batch_id, product_name, category, optimal_price, buy_cost, price_floor, quantity_remaining,
       discount_starts_at, discard_at, current_discount_pct, current_price, last_calculated_at,
       CASE WHEN d >= 0 THEN (d + 500000) // 1000000 ELSE -((-d + 500000) // 1000000) END
         AS seconds_until_discard
FROM deals
ORDER BY current_discount_pct DESC NULLS LAST, batch_id
