-- Rows whose parent row is missing.
SELECT DISTINCT 'batches' AS table_name, id, product_type_id AS parent_id FROM batches
WHERE product_type_id NOT IN (SELECT id FROM product_types WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'discount_events', id, batch_id FROM discount_events
WHERE batch_id NOT IN (SELECT id FROM batches WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'disposal_log', id, batch_id FROM disposal_log
WHERE batch_id NOT IN (SELECT id FROM batches WHERE id IS NOT NULL)
