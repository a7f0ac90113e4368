-- All products without their creation time, by category, name and id.
SELECT id, name, category, buy_cost, optimal_price, days_until_start_of_discount, days_until_discard
FROM product_types
ORDER BY category, name, id
