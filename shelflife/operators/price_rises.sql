-- Snapshots priced above the previous snapshot of a normal-margin shipment.
WITH d AS (
  SELECT DISTINCT e.id, e.batch_id, e.calculated_at, e.discounted_price
  FROM discount_events e JOIN batches b ON b.id = e.batch_id JOIN product_types p ON p.id = b.product_type_id
  WHERE e.discounted_price IS NOT NULL AND p.optimal_price >= p.buy_cost * 1.08
), l AS (
  SELECT *, lag(id) OVER w AS previous_id, lag(discounted_price) OVER w AS previous_price
  FROM d WINDOW w AS (PARTITION BY batch_id ORDER BY calculated_at, id)
)
SELECT id, batch_id, calculated_at, discounted_price, previous_id, previous_price
FROM l WHERE discounted_price > previous_price
