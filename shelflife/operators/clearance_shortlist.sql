WITH pace AS (
    SELECT batch_id, (round(sum(units_sold), 6) + 0.0) / (sum(epoch_us(to_at) - epoch_us(from_at)) / 86400e6) AS pace
    FROM sales_ledger WHERE to_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' GROUP BY 1),
risk AS (
    SELECT b.id AS batch_id, quantity_remaining, round(buy_cost::DOUBLE * greatest(0, least(quantity_remaining, quantity_remaining
        - pace * (epoch_us(discard_at) - epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00')) / 86400e6)), 2) AS cost
    FROM batches b JOIN product_types p ON p.id = b.product_type_id JOIN pace ON pace.batch_id = b.id
    WHERE discard_at > TIMESTAMPTZ '2024-02-01 00:00:00+00' AND quantity_remaining > 0)
SELECT row_number() OVER w AS position, batch_id, quantity_remaining, cost AS cost_at_risk,
    (sum(quantity_remaining) OVER w)::BIGINT AS running_units, (sum(cost::DECIMAL(20, 2)) OVER w)::DOUBLE AS running_cost
FROM risk WHERE cost > 0 WINDOW w AS (ORDER BY cost DESC, batch_id)
