-- Curve price of every shipment inside its window at 2024-02-01 00:00 UTC.
WITH d AS (
  SELECT b.id AS batch_id, p.name AS product_name, p.optimal_price AS full_price,
         CAST(p.optimal_price AS DOUBLE) AS price, CAST(p.buy_cost AS DOUBLE) AS cost,
         b.discount_starts_at AS s, b.discard_at AS x,
         (epoch_us(b.discard_at) - epoch_us(b.discount_starts_at)) / 1e6 AS w,
         (epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(b.discount_starts_at)) / 1e6 AS e
  FROM batches b JOIN product_types p ON p.id = b.product_type_id
  WHERE b.discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
    AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= b.discard_at
), f AS (
  SELECT *, 1.0::DOUBLE - (1.08::DOUBLE * cost) / NULLIF(price, 0) AS m FROM d
), g AS (
  SELECT *, least(m * pow(least(e / w, 1.0::DOUBLE), 1.6::DOUBLE), m) AS frac FROM f
)
SELECT batch_id, product_name, full_price AS optimal_price,
       CASE WHEN price IS NULL OR cost IS NULL THEN NULL
            WHEN w <= 0 OR e <= 0 THEN CAST(0 AS DECIMAL(7,2))
            ELSE CAST(round(CAST(100 * frac AS DECIMAL(24,10)), 2) AS DECIMAL(7,2)) END AS discount_pct,
       CASE WHEN price IS NULL OR cost IS NULL THEN NULL
            WHEN w <= 0 OR e <= 0 THEN CAST(full_price AS DECIMAL(10,2))
            WHEN frac IS NULL THEN NULL
            ELSE CAST(greatest(round(CAST(price * (1 - frac) AS DECIMAL(24,10)), 2),
                               round(CAST(1.08::DOUBLE * cost AS DECIMAL(24,10)), 2)) AS DECIMAL(10,2))
       END AS sale_price
FROM g
