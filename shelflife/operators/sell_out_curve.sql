WITH details AS (
    SELECT b.id AS batch_id, category, received_at, quantity_received, epoch_us(discard_at) - epoch_us(received_at) AS life
    FROM batches b JOIN product_types p ON p.id = b.product_type_id),
ledger AS (
    SELECT l.batch_id, epoch_us(from_at) - epoch_us(received_at) AS a, epoch_us(to_at) - epoch_us(received_at) AS z, units_sold
    FROM sales_ledger l JOIN details USING (batch_id)),
ages AS (
    SELECT d.*, unnest(range(least(life, counted) // 86400000000)) AS age
    FROM details d JOIN (SELECT batch_id, max(z) AS counted FROM ledger GROUP BY 1) USING (batch_id)),
days AS (
    SELECT category, age, quantity_received
        - coalesce((SELECT sum(units_sold * (least(z, age * 86400000000) - a) / (z - a)) FROM ledger l
                    WHERE l.batch_id = g.batch_id AND a < age * 86400000000), 0)
        - coalesce((SELECT sum(quantity_disposed) FROM disposal_log x WHERE x.batch_id = g.batch_id
                    AND disposed_at > received_at AND epoch_us(disposed_at) - epoch_us(received_at) <= age * 86400000000), 0) AS held,
        (SELECT sum(units_sold * (least(z, (age + 1) * 86400000000) - greatest(a, age * 86400000000)) / (z - a)) FROM ledger l
         WHERE l.batch_id = g.batch_id AND a < (age + 1) * 86400000000 AND z > age * 86400000000) AS sold
    FROM ages g),
sums AS (SELECT category, age, count(*) AS shipments, sum(held) AS held, sum(sold) AS sold FROM days GROUP BY ALL)
SELECT category, age::INT AS age_days, shipments, round(held, 6) + 0.0 AS units_held, round(sold, 6) + 0.0 AS units_sold,
    CASE WHEN min(round(held, 6)) OVER w > 0 THEN round(product(1 - sold / held) OVER w, 9) END AS share_unsold
FROM sums WINDOW w AS (PARTITION BY category ORDER BY age)
