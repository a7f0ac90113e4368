-- Rows read, distinct, accepted and rejected per table when loading with rule, key and parent checks.
WITH pd AS (SELECT DISTINCT * FROM product_types),
bd AS (SELECT DISTINCT * FROM batches),
ed AS (SELECT DISTINCT * FROM discount_events),
dd AS (SELECT DISTINCT * FROM disposal_log),
p_bad AS (
  SELECT id FROM pd
  WHERE id IS NULL OR name IS NULL OR category IS NULL OR buy_cost IS NULL OR optimal_price IS NULL
     OR days_until_start_of_discount IS NULL OR days_until_discard IS NULL OR created_at IS NULL
     OR buy_cost <= 0 OR optimal_price <= buy_cost OR days_until_start_of_discount < 0
     OR days_until_discard <= days_until_start_of_discount
  UNION SELECT id FROM pd GROUP BY id HAVING count(*) > 1
),
b_bad AS (
  SELECT id FROM bd
  WHERE id IS NULL OR product_type_id IS NULL OR quantity_received IS NULL OR quantity_remaining IS NULL
     OR received_at IS NULL OR discard_at IS NULL OR discount_starts_at IS NULL OR created_at IS NULL
     OR quantity_received <= 0 OR quantity_remaining < 0 OR quantity_remaining > quantity_received
     OR discard_at <= discount_starts_at
  UNION SELECT id FROM bd GROUP BY id HAVING count(*) > 1
  UNION SELECT id FROM bd WHERE product_type_id NOT IN (SELECT id FROM product_types WHERE id IS NOT NULL)
),
e_bad AS (
  SELECT id FROM ed
  WHERE id IS NULL OR batch_id IS NULL OR discount_percentage IS NULL OR discounted_price IS NULL
     OR calculated_at IS NULL OR discount_percentage < 0 OR discount_percentage > 100 OR discounted_price <= 0
  UNION SELECT id FROM ed GROUP BY id HAVING count(*) > 1
  UNION SELECT id FROM ed WHERE batch_id NOT IN (SELECT id FROM batches WHERE id IS NOT NULL)
),
d_bad AS (
  SELECT id FROM dd
  WHERE id IS NULL OR batch_id IS NULL OR disposal_method IS NULL OR quantity_disposed IS NULL
     OR disposed_at IS NULL OR quantity_disposed <= 0
     OR disposal_method NOT IN ('discarded', 'donated', 'animal_feed')
  UNION SELECT id FROM dd GROUP BY id HAVING count(*) > 1
  UNION SELECT id FROM dd WHERE batch_id NOT IN (SELECT id FROM batches WHERE id IS NOT NULL)
)
SELECT 'product_types' AS table_name, (SELECT count(*) FROM product_types) AS rows_read,
       (SELECT count(*) FROM pd) AS rows_distinct,
       (SELECT count(*) FROM pd WHERE id NOT IN (SELECT id FROM p_bad)) AS rows_accepted,
       (SELECT count(*) FROM pd WHERE id IN (SELECT id FROM p_bad)) AS rows_rejected
UNION ALL
SELECT 'batches', (SELECT count(*) FROM batches), (SELECT count(*) FROM bd),
       (SELECT count(*) FROM bd WHERE id NOT IN (SELECT id FROM b_bad)),
       (SELECT count(*) FROM bd WHERE id IN (SELECT id FROM b_bad))
UNION ALL
SELECT 'discount_events', (SELECT count(*) FROM discount_events), (SELECT count(*) FROM ed),
       (SELECT count(*) FROM ed WHERE id NOT IN (SELECT id FROM e_bad)),
       (SELECT count(*) FROM ed WHERE id IN (SELECT id FROM e_bad))
UNION ALL
SELECT 'disposal_log', (SELECT count(*) FROM disposal_log), (SELECT count(*) FROM dd),
       (SELECT count(*) FROM dd WHERE id NOT IN (SELECT id FROM d_bad)),
       (SELECT count(*) FROM dd WHERE id IN (SELECT id FROM d_bad))
