-- Ids stored on two or more rows, with stored copies and distinct versions.
SELECT 'product_types' AS table_name, id, count(*) AS copies, count(DISTINCT t) AS versions
FROM product_types t GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'batches', id, count(*), count(DISTINCT t) FROM batches t GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'discount_events', id, count(*), count(DISTINCT t) FROM discount_events t GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'disposal_log', id, count(*), count(DISTINCT t) FROM disposal_log t GROUP BY id HAVING count(*) >= 2
