-- Stored snapshots whose values differ from the curve at their own stamped instant.
WITH d AS (
  SELECT DISTINCT s.id, s.batch_id, s.calculated_at, s.discount_percentage AS stored_pct,
         s.discounted_price AS stored_price, p.optimal_price AS full_price,
         CAST(p.optimal_price AS DOUBLE) AS price, CAST(p.buy_cost AS DOUBLE) AS cost,
         b.discount_starts_at AS st,
         (epoch_us(b.discard_at) - epoch_us(b.discount_starts_at)) / 1e6 AS w,
         (epoch_us(s.calculated_at) - epoch_us(b.discount_starts_at)) / 1e6 AS e
  FROM discount_events s JOIN batches b ON b.id = s.batch_id JOIN product_types p ON p.id = b.product_type_id
), f AS (
  SELECT *, 1.0::DOUBLE - (1.08::DOUBLE * cost) / NULLIF(price, 0) AS m FROM d
), g AS (
  SELECT *, least(m * pow(least(e / w, 1.0::DOUBLE), 1.6::DOUBLE), m) AS frac FROM f
), x AS (
  SELECT *,
         CASE WHEN price IS NULL OR cost IS NULL OR st IS NULL THEN NULL
              WHEN w <= 0 OR e <= 0 THEN CAST(0 AS DECIMAL(7,2))
              ELSE CAST(round(CAST(100 * frac AS DECIMAL(24,10)), 2) AS DECIMAL(7,2)) END AS expected_pct,
         CASE WHEN price IS NULL OR cost IS NULL OR st IS NULL THEN NULL
              WHEN w <= 0 OR e <= 0 THEN CAST(full_price AS DECIMAL(10,2))
              WHEN frac IS NULL THEN NULL
            ELSE CAST(greatest(round(CAST(price * (1 - frac) AS DECIMAL(24,10)), 2),
                                 round(CAST(1.08::DOUBLE * cost AS DECIMAL(24,10)), 2)) AS DECIMAL(10,2))
         END AS expected_price
  FROM g
)
SELECT id, batch_id, calculated_at, stored_pct, stored_price, expected_pct, expected_price
FROM x
WHERE expected_pct IS NOT NULL AND expected_price IS NOT NULL
  AND (stored_pct IS DISTINCT FROM expected_pct OR stored_price IS DISTINCT FROM expected_price)
