-- Distinct snapshots of known shipments checked against the exact and the rounded floor.
WITH s AS (SELECT DISTINCT * FROM discount_events)
SELECT s.id, s.batch_id, s.discounted_price, p.buy_cost,
       CAST(round(p.buy_cost * 1.08, 2) AS DECIMAL(10,2)) AS floor_rounded,
       s.discounted_price >= p.buy_cost * 1.08 AS above_exact_floor,
       s.discounted_price >= round(p.buy_cost * 1.08, 2) AS above_rounded_floor
FROM s JOIN batches b ON b.id = s.batch_id JOIN product_types p ON p.id = b.product_type_id
