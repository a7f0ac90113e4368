-- Shipments whose newest instant holds several snapshots with different values.
WITH d AS (SELECT DISTINCT * FROM discount_events),
m AS (SELECT batch_id, max(calculated_at) AS c FROM d GROUP BY batch_id),
t AS (SELECT d.* FROM d JOIN m ON d.batch_id = m.batch_id AND d.calculated_at = m.c)
SELECT batch_id, calculated_at, count(DISTINCT id) AS snapshots, min(discounted_price) AS min_price,
       max(discounted_price) AS max_price, max(id) AS winning_id
FROM t GROUP BY batch_id, calculated_at
HAVING count(DISTINCT id) >= 2 AND count(DISTINCT (discount_percentage, discounted_price)) > 1
