WITH sales AS (
    SELECT category, l.batch_id, units_sold AS u, (epoch_us(to_at) - epoch_us(from_at)) / 86400e6 AS days,
        100 * (1 - unit_price::DOUBLE / optimal_price::DOUBLE) AS d
    FROM sales_ledger l JOIN batches b ON b.id = l.batch_id JOIN product_types p ON p.id = b.product_type_id
    WHERE phase IN ('before', 'during') AND unit_price > 0 AND unit_price <= optimal_price),
shipments AS (
    SELECT batch_id, sum(u) / sum(days) AS pace, sum(d * days) / sum(days) AS mean FROM sales GROUP BY 1 HAVING round(sum(u), 6) > 0),
sums AS (
    SELECT category, count(DISTINCT batch_id) AS shipments, sum(u * (d - mean)) AS gain, sum(days * pace * (d - mean) ** 2) AS evidence
    FROM sales JOIN shipments USING (batch_id) GROUP BY 1)
SELECT category, shipments, round(evidence, 6) AS evidence,
    (gain + 10000 * (SELECT CASE WHEN round(sum(evidence), 6) > 0 THEN sum(gain) / sum(evidence) END FROM sums)) / (evidence + 10000) AS response
FROM sums
