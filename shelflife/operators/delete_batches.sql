-- Rows removed and left per table when the requested shipments are deleted with their rows.
WITH t AS (SELECT DISTINCT batch_id AS id FROM removals WHERE batch_id IS NOT NULL)
SELECT 'batches' AS table_name, count(*) FILTER (WHERE id IN (SELECT id FROM t)) AS rows_removed,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM t)) AS rows_left FROM batches
UNION ALL
SELECT 'discount_events', count(*) FILTER (WHERE batch_id IN (SELECT id FROM t)),
       count(*) FILTER (WHERE batch_id NOT IN (SELECT id FROM t)) FROM discount_events
UNION ALL
SELECT 'disposal_log', count(*) FILTER (WHERE batch_id IN (SELECT id FROM t)),
       count(*) FILTER (WHERE batch_id NOT IN (SELECT id FROM t)) FROM disposal_log
