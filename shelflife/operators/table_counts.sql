-- Stored rows of each inventory table.
SELECT 'product_types' AS table_name, count(*) AS row_count FROM product_types
UNION ALL SELECT 'batches', count(*) FROM batches
UNION ALL SELECT 'discount_events', count(*) FROM discount_events
UNION ALL SELECT 'disposal_log', count(*) FROM disposal_log
