WITH details AS (
    SELECT DISTINCT b.id AS batch_id, b.received_at, b.quantity_received, b.discount_starts_at, b.discard_at, p.optimal_price
    FROM batches b JOIN product_types p ON p.id = b.product_type_id),
counts AS (
    SELECT batch_id, received_at AS moment, quantity_received AS quantity FROM details
    UNION ALL
    SELECT h.batch_id, h.counted_at, max_by(h.quantity_counted, h.count_id)
    FROM stock_history h JOIN details d USING (batch_id)
    WHERE h.counted_at > d.received_at AND h.quantity_counted BETWEEN 0 AND d.quantity_received
    GROUP BY 1, 2),
gaps AS (
    SELECT * FROM (SELECT batch_id, moment AS a, quantity AS q, lead(moment) OVER w AS z, lead(quantity) OVER w AS r
                   FROM counts WINDOW w AS (PARTITION BY batch_id ORDER BY moment)) WHERE z IS NOT NULL),
sold AS (
    SELECT g.batch_id, a, z, any_value(q) - any_value(r) - coalesce(sum(d.quantity_disposed), 0) AS units
    FROM gaps g LEFT JOIN (SELECT DISTINCT id, batch_id, disposed_at, quantity_disposed FROM disposal_log) d
        ON d.batch_id = g.batch_id AND d.disposed_at > a AND d.disposed_at <= z
    GROUP BY 1, 2, 3),
cuts AS (
    SELECT batch_id, discount_starts_at AS moment FROM details UNION SELECT batch_id, discard_at FROM details
    UNION SELECT batch_id, calculated_at FROM discount_events),
edges AS (
    SELECT batch_id, a, z, units, a AS from_at FROM sold
    UNION SELECT s.batch_id, a, z, units, c.moment FROM sold s JOIN cuts c ON c.batch_id = s.batch_id AND c.moment > a AND c.moment < z),
pieces AS (
    SELECT *, coalesce(lead(from_at) OVER (PARTITION BY batch_id, a ORDER BY from_at), z) AS to_at FROM edges),
snapshots AS (
    SELECT batch_id, calculated_at, max_by({'price': discounted_price}, id) AS s FROM discount_events GROUP BY 1, 2)
SELECT p.batch_id, p.from_at, p.to_at,
    CASE WHEN discount_starts_at IS NULL OR discount_starts_at >= discard_at THEN NULL
        WHEN to_at <= discount_starts_at THEN 'before' WHEN to_at <= discard_at THEN 'during' ELSE 'after' END AS phase,
    units::DOUBLE * (epoch_us(to_at) - epoch_us(from_at)) / (epoch_us(z) - epoch_us(a)) AS units_sold,
    CASE WHEN s.s IS NULL THEN optimal_price ELSE s.s.price END AS unit_price
FROM pieces p JOIN details d USING (batch_id)
ASOF LEFT JOIN snapshots s ON s.batch_id = p.batch_id AND s.calculated_at <= p.from_at
