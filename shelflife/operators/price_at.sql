-- Each distinct look-up priced on the curve at its instant (2024-02-01 00:00 UTC when none).
WITH r AS (
  SELECT DISTINCT request_id, batch_id,
         coalesce(at_timestamp, TIMESTAMPTZ '2024-02-01 00:00:00+00') AS priced_at
  FROM price_requests
), d AS (
  SELECT r.request_id, r.batch_id, r.priced_at, b.id AS found_id, p.optimal_price AS full_price,
         CAST(p.optimal_price AS DOUBLE) AS price, CAST(p.buy_cost AS DOUBLE) AS cost,
         b.discount_starts_at AS s, b.discard_at AS x,
         (epoch_us(b.discard_at) - epoch_us(b.discount_starts_at)) / 1e6 AS w,
         (epoch_us(r.priced_at) - epoch_us(b.discount_starts_at)) / 1e6 AS e
  FROM r
  LEFT JOIN (batches b JOIN product_types p ON p.id = b.product_type_id)
    ON b.id = r.batch_id AND r.batch_id > 0
), f AS (
  SELECT *, 1.0::DOUBLE - (1.08::DOUBLE * cost) / NULLIF(price, 0) AS m FROM d
), g AS (
  SELECT *, least(m * pow(least(e / w, 1.0::DOUBLE), 1.6::DOUBLE), m) AS frac FROM f
)
SELECT request_id, batch_id, priced_at,
       CASE WHEN batch_id IS NULL OR batch_id <= 0 THEN 'invalid'
            WHEN found_id IS NULL THEN 'not_found' ELSE 'priced' END AS outcome,
       CASE WHEN found_id IS NULL OR price IS NULL OR cost IS NULL OR s IS NULL OR x IS NULL THEN NULL
            WHEN w <= 0 OR e <= 0 THEN CAST(0 AS DECIMAL(7,2))
            ELSE CAST(round(CAST(100 * frac AS DECIMAL(24,10)), 2) AS DECIMAL(7,2)) END AS discount_pct,
       CASE WHEN found_id IS NULL OR price IS NULL OR cost IS NULL OR s IS NULL OR x IS NULL THEN NULL
            WHEN w <= 0 OR e <= 0 THEN CAST(full_price AS DECIMAL(10,2))
            WHEN frac IS NULL THEN NULL
            ELSE CAST(greatest(round(CAST(price * (1 - frac) AS DECIMAL(24,10)), 2),
                               round(CAST(1.08::DOUBLE * cost AS DECIMAL(24,10)), 2)) AS DECIMAL(10,2))
       END AS sale_price
FROM g
