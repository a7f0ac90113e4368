-- Every shipment priced on the preview curve at 2024-02-01 00:00 UTC; null outside the window.
WITH d AS (
  SELECT b.id AS batch_id, CAST(p.optimal_price AS DOUBLE) AS price,
         1.08::DOUBLE * CAST(p.buy_cost AS DOUBLE) AS fl,
         b.discount_starts_at AS s, b.discard_at AS x,
         CAST(epoch_ms(b.discard_at) - epoch_ms(b.discount_starts_at) AS DOUBLE) AS w,
         CAST(epoch_ms(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_ms(b.discount_starts_at) AS DOUBLE) AS e
  FROM batches b JOIN product_types p ON p.id = b.product_type_id
), f AS (
  SELECT *, 100 * (price - fl) / NULLIF(price, 0) * pow(e / w, 1.6::DOUBLE) AS pct,
         price IS NULL OR fl IS NULL OR s IS NULL OR x IS NULL
           OR TIMESTAMPTZ '2024-02-01 00:00:00+00' < s OR TIMESTAMPTZ '2024-02-01 00:00:00+00' > x
           OR w <= 0 AS outside
  FROM d
)
SELECT batch_id,
       CASE WHEN outside THEN NULL ELSE pct + 0.0 END AS discount_pct,
       CASE WHEN outside THEN NULL ELSE greatest(fl, price * (1 - pct / 100)) + 0.0 END AS sale_price
FROM f
