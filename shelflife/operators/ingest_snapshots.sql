-- One row per distinct snapshot id and reason it is rejected.
WITH s AS (SELECT DISTINCT * FROM discount_events),
c AS (
  SELECT s.*, b.id AS found, p.buy_cost
  FROM s LEFT JOIN batches b ON b.id = s.batch_id LEFT JOIN product_types p ON p.id = b.product_type_id
)
SELECT DISTINCT id, batch_id, calculated_at, reason FROM (
  SELECT id, batch_id, calculated_at, unnest(list_filter([
    CASE WHEN discount_percentage IS NULL OR discounted_price IS NULL THEN 'not_null' END,
    CASE WHEN discount_percentage < 0 OR discount_percentage > 100 THEN 'percentage_out_of_range' END,
    CASE WHEN discounted_price <= 0 THEN 'price_not_positive' END,
    CASE WHEN found IS NULL THEN 'unknown_batch' END,
    CASE WHEN discounted_price < round(buy_cost * 1.08, 2) THEN 'below_floor' END
  ], lambda x: x IS NOT NULL)) AS reason FROM c
) r
