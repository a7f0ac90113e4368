-- Per product with shipments: shipments, units received and disposed (by method), waste share.
WITH d AS (
  SELECT batch_id, sum(quantity_disposed) AS units,
         sum(CASE WHEN disposal_method = 'discarded' THEN quantity_disposed ELSE 0 END) AS discarded,
         sum(CASE WHEN disposal_method = 'donated' THEN quantity_disposed ELSE 0 END) AS donated,
         sum(CASE WHEN disposal_method = 'animal_feed' THEN quantity_disposed ELSE 0 END) AS feed
  FROM disposal_log GROUP BY batch_id
), per_product AS (
  SELECT b.product_type_id, count(*) AS batches, sum(b.quantity_received) AS units_received,
         coalesce(sum(d.units), 0) AS units_disposed, coalesce(sum(d.discarded), 0) AS discarded_units,
         coalesce(sum(d.donated), 0) AS donated_units, coalesce(sum(d.feed), 0) AS animal_feed_units
  FROM batches b LEFT JOIN d ON d.batch_id = b.id
  GROUP BY b.product_type_id
)
SELECT x.product_type_id, p.name AS product_name, p.category, x.batches,
       CAST(x.units_received AS BIGINT), CAST(x.units_disposed AS BIGINT),
       CAST(x.discarded_units AS BIGINT), CAST(x.donated_units AS BIGINT),
       CAST(x.animal_feed_units AS BIGINT),
       CASE WHEN x.units_received = 0 THEN NULL
            ELSE CAST(x.units_disposed AS DOUBLE) / CAST(x.units_received AS DOUBLE) END AS waste_share
FROM per_product x JOIN product_types p ON p.id = x.product_type_id
