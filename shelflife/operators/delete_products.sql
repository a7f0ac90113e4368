-- Outcome of each requested product deletion.
WITH t AS (SELECT DISTINCT product_type_id FROM removals WHERE product_type_id IS NOT NULL),
u AS (SELECT product_type_id, count(*) AS n FROM batches GROUP BY product_type_id)
SELECT t.product_type_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM product_types p WHERE p.id = t.product_type_id) THEN 'unknown'
            WHEN coalesce(u.n, 0) > 0 THEN 'blocked' ELSE 'removed' END AS outcome,
       coalesce(u.n, 0) AS batches
FROM t LEFT JOIN u ON u.product_type_id = t.product_type_id
