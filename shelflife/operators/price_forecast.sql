-- Curve price of each unexpired shipment every day for 7 days from 2024-02-01, up to its discard time.
WITH k AS (SELECT range AS k FROM range(0, 8)),
d AS (
  SELECT b.id AS batch_id, TIMESTAMPTZ '2024-02-01 00:00:00+00' + k.k * INTERVAL '1 day' AS forecast_at,
         p.optimal_price AS full_price, CAST(p.optimal_price AS DOUBLE) AS price,
         CAST(p.buy_cost AS DOUBLE) AS cost, b.discount_starts_at AS s, b.discard_at AS x
  FROM batches b JOIN product_types p ON p.id = b.product_type_id, k
  WHERE TIMESTAMPTZ '2024-02-01 00:00:00+00' < b.discard_at
    AND TIMESTAMPTZ '2024-02-01 00:00:00+00' + k.k * INTERVAL '1 day' <= b.discard_at
), e AS (
  SELECT *, (epoch_us(x) - epoch_us(s)) / 1e6 AS w, (epoch_us(forecast_at) - epoch_us(s)) / 1e6 AS e
  FROM d
), f AS (
  SELECT *, 1.0::DOUBLE - (1.08::DOUBLE * cost) / NULLIF(price, 0) AS m FROM e
), g AS (
  SELECT *, least(m * pow(least(e / w, 1.0::DOUBLE), 1.6::DOUBLE), m) AS frac FROM f
)
SELECT batch_id, forecast_at,
       CASE WHEN price IS NULL OR cost IS NULL OR s IS NULL THEN NULL
            WHEN w <= 0 OR e <= 0 THEN CAST(0 AS DECIMAL(7,2))
            ELSE CAST(round(CAST(100 * frac AS DECIMAL(24,10)), 2) AS DECIMAL(7,2)) END AS discount_pct,
       CASE WHEN price IS NULL OR cost IS NULL OR s IS NULL THEN NULL
            WHEN w <= 0 OR e <= 0 THEN CAST(full_price AS DECIMAL(10,2))
            WHEN frac IS NULL THEN NULL
            ELSE CAST(greatest(round(CAST(price * (1 - frac) AS DECIMAL(24,10)), 2),
                               round(CAST(1.08::DOUBLE * cost AS DECIMAL(24,10)), 2)) AS DECIMAL(10,2))
       END AS sale_price
FROM g
