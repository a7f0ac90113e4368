-- Shipments joined to their product; shipments without a product are left out.
SELECT b.id AS batch_id, b.product_type_id, p.name AS product_name, p.category, p.buy_cost,
       p.optimal_price, b.quantity_received, b.quantity_remaining, b.received_at,
       b.discount_starts_at, b.discard_at, b.created_at
FROM batches b JOIN product_types p ON p.id = b.product_type_id
