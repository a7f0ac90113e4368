-- Shipments whose disposal records disagree with their stock at 2024-02-01 00:00 UTC.
WITH d AS (
  SELECT batch_id, count(*) AS n, sum(quantity_disposed) AS units, min(disposed_at) AS first_at
  FROM disposal_log GROUP BY batch_id
), x AS (
  SELECT b.id AS batch_id, b.quantity_received, b.quantity_remaining, b.discard_at,
         coalesce(d.n, 0) AS disposals, CAST(d.units AS BIGINT) AS units_disposed, d.first_at
  FROM batches b LEFT JOIN d ON d.batch_id = b.id
)
SELECT batch_id, 'over_disposed' AS issue, quantity_received, quantity_remaining, disposals, units_disposed
FROM x WHERE units_disposed > quantity_received
UNION ALL
SELECT batch_id, 'awaiting_disposal', quantity_received, quantity_remaining, disposals, units_disposed
FROM x WHERE discard_at < TIMESTAMPTZ '2024-02-01 00:00:00+00' AND quantity_remaining > 0 AND disposals = 0
UNION ALL
SELECT batch_id, 'early_disposal', quantity_received, quantity_remaining, disposals, units_disposed
FROM x WHERE first_at < discard_at
