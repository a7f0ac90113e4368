-- Shipments past discard at 2024-02-01 00:00 UTC: units sold, disposed and the sold share.
WITH d AS (SELECT batch_id, sum(quantity_disposed) AS units FROM disposal_log GROUP BY batch_id),
x AS (
  SELECT b.id AS batch_id, p.category, b.quantity_received, b.quantity_remaining,
         CAST(coalesce(d.units, 0) AS BIGINT) AS units_disposed
  FROM batches b JOIN product_types p ON p.id = b.product_type_id LEFT JOIN d ON d.batch_id = b.id
  WHERE b.discard_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
)
SELECT batch_id, category, quantity_received, quantity_remaining, units_disposed,
       CAST(quantity_received AS BIGINT) - quantity_remaining - units_disposed AS units_sold,
       CASE WHEN quantity_received = 0 THEN NULL
            ELSE CAST(CAST(quantity_received AS BIGINT) - quantity_remaining - units_disposed AS DOUBLE)
                 / quantity_received END AS sell_through
FROM x
