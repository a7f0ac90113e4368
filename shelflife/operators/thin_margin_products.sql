-- Products priced above cost but below cost plus the 8% minimum margin.
SELECT id, name, category, buy_cost, optimal_price,
       CAST(round(buy_cost * 1.08, 2) AS DECIMAL(10,2)) AS floor_price,
       CAST(round(buy_cost * 1.08, 2) - optimal_price AS DECIMAL(11,2)) AS shortfall
FROM product_types
WHERE buy_cost > 0 AND buy_cost < optimal_price AND optimal_price < buy_cost * 1.08
