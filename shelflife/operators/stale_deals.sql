-- Current deals whose stored price is over 24 hours old or differs from the live curve price.
WITH latest AS (
  SELECT batch_id, discounted_price, calculated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY calculated_at DESC, id DESC) AS rn
        FROM discount_events) r
  WHERE rn = 1
), d AS (
  SELECT b.id AS batch_id, l.calculated_at AS last_calculated_at, l.discounted_price AS current_price,
         p.optimal_price AS full_price, CAST(p.optimal_price AS DOUBLE) AS price,
         CAST(p.buy_cost AS DOUBLE) AS cost,
         (epoch_us(b.discard_at) - epoch_us(b.discount_starts_at)) / 1e6 AS w,
         (epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(b.discount_starts_at)) / 1e6 AS e,
         CAST(floor((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(l.calculated_at)) / 1000000)
              AS BIGINT) AS age_seconds
  FROM batches b JOIN product_types p ON p.id = b.product_type_id JOIN latest l ON l.batch_id = b.id
  WHERE b.discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
    AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= b.discard_at AND b.quantity_remaining > 0
), f AS (
  SELECT *, 1.0::DOUBLE - (1.08::DOUBLE * cost) / NULLIF(price, 0) AS m FROM d
), g AS (
  SELECT *, least(m * pow(least(e / w, 1.0::DOUBLE), 1.6::DOUBLE), m) AS frac FROM f
), x AS (
  SELECT *, CASE WHEN price IS NULL OR cost IS NULL THEN NULL
                 WHEN w <= 0 OR e <= 0 THEN CAST(full_price AS DECIMAL(10,2))
                 WHEN frac IS NULL THEN NULL
            ELSE CAST(greatest(round(CAST(price * (1 - frac) AS DECIMAL(24,10)), 2),
                                    round(CAST(1.08::DOUBLE * cost AS DECIMAL(24,10)), 2)) AS DECIMAL(10,2))
            END AS live_price
  FROM g
)
SELECT batch_id, last_calculated_at, age_seconds, age_seconds > 86400 AS is_old, current_price, live_price,
       CAST(live_price - current_price AS DECIMAL(11,2)) AS drift
FROM x
WHERE age_seconds > 86400 OR (live_price - current_price IS NOT NULL AND live_price - current_price <> 0)
