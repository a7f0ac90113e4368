WITH details AS (
    SELECT b.id AS batch_id, category, buy_cost, received_at, quantity_received, discard_at
    FROM batches b JOIN product_types p ON p.id = b.product_type_id),
midnights AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-02 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00', INTERVAL 1 DAY)) AS as_of),
counts AS (
    SELECT batch_id, received_at AS moment, quantity_received AS quantity FROM details
    UNION ALL
    SELECT h.batch_id, h.counted_at, max_by(h.quantity_counted, h.count_id)
    FROM stock_history h JOIN details d USING (batch_id)
    WHERE h.counted_at > d.received_at AND h.quantity_counted BETWEEN 0 AND d.quantity_received GROUP BY 1, 2),
last_counts AS (
    SELECT as_of, batch_id, max(moment) AS moment, max_by(quantity, moment) AS quantity
    FROM midnights JOIN counts ON moment <= as_of GROUP BY 1, 2),
gone AS (
    SELECT as_of, c.batch_id, sum(quantity_disposed) AS gone
    FROM last_counts c JOIN (SELECT DISTINCT id, batch_id, disposed_at, quantity_disposed FROM disposal_log) x
        ON x.batch_id = c.batch_id AND disposed_at > moment AND disposed_at <= as_of GROUP BY 1, 2),
stock AS (
    SELECT as_of, batch_id, quantity - coalesce(gone, 0) AS stock FROM last_counts LEFT JOIN gone USING (as_of, batch_id))
SELECT as_of, category, count(*) AS batches, sum(stock)::BIGINT AS units, sum(stock * coalesce(buy_cost, 0))::DECIMAL(20, 2) AS cost,
    coalesce(sum(stock) FILTER (discard_at < as_of), 0)::BIGINT AS expired_units
FROM stock JOIN details USING (batch_id) WHERE stock > 0 GROUP BY 1, 2
