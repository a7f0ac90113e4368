-- Shipments whose preview and authoritative prices differ by over a cent at 2024-02-01 00:00 UTC.
WITH d AS (
  SELECT b.id AS batch_id, p.optimal_price AS full_price, CAST(p.optimal_price AS DOUBLE) AS price,
         CAST(p.buy_cost AS DOUBLE) AS cost, b.discount_starts_at AS s, b.discard_at AS x,
         (epoch_us(b.discard_at) - epoch_us(b.discount_starts_at)) / 1e6 AS w,
         (epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(b.discount_starts_at)) / 1e6 AS e,
         CAST(epoch_ms(b.discard_at) - epoch_ms(b.discount_starts_at) AS DOUBLE) AS wm,
         CAST(epoch_ms(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_ms(b.discount_starts_at) AS DOUBLE) AS em
  FROM batches b JOIN product_types p ON p.id = b.product_type_id
), f AS (
  SELECT *, 1.0::DOUBLE - (1.08::DOUBLE * cost) / NULLIF(price, 0) AS m,
         100 * (price - 1.08::DOUBLE * cost) / NULLIF(price, 0) * pow(em / wm, 1.6::DOUBLE) AS ppct
  FROM d
), g AS (
  SELECT *, least(m * pow(least(e / w, 1.0::DOUBLE), 1.6::DOUBLE), m) AS frac FROM f
), x AS (
  SELECT batch_id,
         CASE WHEN price IS NULL OR cost IS NULL OR s IS NULL THEN NULL
              WHEN w <= 0 OR e <= 0 THEN CAST(full_price AS DECIMAL(10,2))
              WHEN frac IS NULL THEN NULL
            ELSE CAST(greatest(round(CAST(price * (1 - frac) AS DECIMAL(24,10)), 2),
                                 round(CAST(1.08::DOUBLE * cost AS DECIMAL(24,10)), 2)) AS DECIMAL(10,2))
         END AS markdown_price,
         CASE WHEN price IS NULL OR cost IS NULL OR s IS NULL
                   OR TIMESTAMPTZ '2024-02-01 00:00:00+00' < s OR TIMESTAMPTZ '2024-02-01 00:00:00+00' > x
                   OR wm <= 0 THEN NULL
              ELSE greatest(1.08::DOUBLE * cost, price * (1 - ppct / 100)) END AS preview_price
  FROM g
)
SELECT batch_id, markdown_price, preview_price, preview_price - CAST(markdown_price AS DOUBLE) AS difference
FROM x
WHERE markdown_price IS NOT NULL AND preview_price IS NOT NULL
  AND abs(preview_price - CAST(markdown_price AS DOUBLE)) > 0.01
