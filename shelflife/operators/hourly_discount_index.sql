-- Mean stored discount per category and UTC hour, over distinct snapshots of known shipments.
WITH s AS (SELECT DISTINCT * FROM discount_events)
SELECT p.category, date_trunc('hour', s.calculated_at) AS hour, count(*) AS snapshots,
       avg(s.discount_percentage)::DOUBLE AS avg_discount_pct
FROM s JOIN batches b ON b.id = s.batch_id JOIN product_types p ON p.id = b.product_type_id
GROUP BY 1, 2
