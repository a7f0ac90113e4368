-- Winning valid stock count per shipment: latest time, then lowest quantity.
WITH u AS (SELECT DISTINCT * FROM stock_updates),
v AS (
  SELECT u.batch_id, b.quantity_remaining AS quantity_before, u.quantity_remaining AS quantity_after,
         u.updated_at
  FROM u JOIN batches b ON b.id = u.batch_id
  WHERE u.quantity_remaining IS NOT NULL AND u.quantity_remaining >= 0
    AND u.quantity_remaining <= b.quantity_received
)
SELECT batch_id, quantity_before, quantity_after, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC, quantity_after) AS rn FROM v
) r WHERE rn = 1
