-- Disposal rows and units per UTC day, category and method, for known shipments.
SELECT CAST(d.disposed_at AS DATE) AS disposal_date, p.category, d.disposal_method,
       count(*) AS disposals, CAST(sum(d.quantity_disposed) AS BIGINT) AS units
FROM disposal_log d JOIN batches b ON b.id = d.batch_id JOIN product_types p ON p.id = b.product_type_id
GROUP BY 1, 2, 3
