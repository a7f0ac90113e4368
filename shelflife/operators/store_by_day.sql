SELECT 'batches' AS table_name, discard_at::DATE AS day, count(*) AS stored_rows FROM (SELECT DISTINCT * FROM batches) GROUP BY 2
UNION ALL
SELECT 'discount_events', calculated_at::DATE, count(*) FROM (SELECT DISTINCT * FROM discount_events) GROUP BY 2
UNION ALL
SELECT 'disposal_log', disposed_at::DATE, count(*) FROM (SELECT DISTINCT * FROM disposal_log) GROUP BY 2
