-- Every broken table rule, one row per (table, id, rule).
SELECT DISTINCT * FROM (
  SELECT 'product_types' AS table_name, id, unnest(list_filter([
    CASE WHEN id IS NULL OR name IS NULL OR category IS NULL OR buy_cost IS NULL OR optimal_price IS NULL
           OR days_until_start_of_discount IS NULL OR days_until_discard IS NULL OR created_at IS NULL
         THEN 'not_null' END,
    CASE WHEN buy_cost <= 0 THEN 'buy_cost_positive' END,
    CASE WHEN optimal_price <= buy_cost THEN 'price_above_cost' END,
    CASE WHEN days_until_start_of_discount < 0 THEN 'discount_day_nonnegative' END,
    CASE WHEN days_until_discard <= days_until_start_of_discount THEN 'discard_after_discount_day' END
  ], lambda x: x IS NOT NULL)) AS rule FROM product_types
  UNION ALL
  SELECT 'batches', id, unnest(list_filter([
    CASE WHEN id IS NULL OR product_type_id IS NULL OR quantity_received IS NULL OR quantity_remaining IS NULL
           OR received_at IS NULL OR discard_at IS NULL OR discount_starts_at IS NULL OR created_at IS NULL
         THEN 'not_null' END,
    CASE WHEN quantity_received <= 0 THEN 'received_positive' END,
    CASE WHEN quantity_remaining < 0 THEN 'remaining_nonnegative' END,
    CASE WHEN quantity_remaining > quantity_received THEN 'remaining_within_received' END,
    CASE WHEN discard_at <= discount_starts_at THEN 'discard_after_discount_start' END
  ], lambda x: x IS NOT NULL)) FROM batches
  UNION ALL
  SELECT 'discount_events', id, unnest(list_filter([
    CASE WHEN id IS NULL OR batch_id IS NULL OR discount_percentage IS NULL OR discounted_price IS NULL
           OR calculated_at IS NULL THEN 'not_null' END,
    CASE WHEN discount_percentage < 0 OR discount_percentage > 100 THEN 'percentage_in_range' END,
    CASE WHEN discounted_price <= 0 THEN 'price_positive' END
  ], lambda x: x IS NOT NULL)) FROM discount_events
  UNION ALL
  SELECT 'disposal_log', id, unnest(list_filter([
    CASE WHEN id IS NULL OR batch_id IS NULL OR disposal_method IS NULL OR quantity_disposed IS NULL
           OR disposed_at IS NULL THEN 'not_null' END,
    CASE WHEN quantity_disposed <= 0 THEN 'quantity_positive' END,
    CASE WHEN disposal_method NOT IN ('discarded', 'donated', 'animal_feed') THEN 'method_in_list' END
  ], lambda x: x IS NOT NULL)) FROM disposal_log
) r
