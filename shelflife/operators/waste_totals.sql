SELECT date_trunc('month', disposed_at)::DATE AS month, category, disposal_method, count(*) AS disposals,
    sum(quantity_disposed)::BIGINT AS units, coalesce(sum(quantity_disposed * buy_cost), 0)::DECIMAL(20, 2) AS cost
FROM disposal_log d JOIN batches b ON b.id = d.batch_id JOIN product_types p ON p.id = b.product_type_id
GROUP BY CUBE (1, 2, 3)
HAVING count(*) > 0
