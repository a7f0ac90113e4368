-- Label text of every current deal at 2024-02-01 00:00 UTC, prices in pesos.
WITH latest AS (
  SELECT batch_id, discount_percentage, discounted_price
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY calculated_at DESC, id DESC) AS rn
        FROM discount_events) r
  WHERE rn = 1
)
SELECT b.id AS batch_id,
       CASE WHEN l.discounted_price IS NULL THEN NULL
            ELSE '$' || format('{:,.2f}', CAST(round(l.discounted_price, 2) AS DOUBLE)) END AS price_text,
       CASE WHEN l.discount_percentage IS NULL THEN NULL
            ELSE CAST(CAST(floor(l.discount_percentage + 0.5) AS BIGINT) AS VARCHAR) || '% OFF' END AS badge,
       CASE p.category WHEN 'Dairy' THEN '🥛' WHEN 'Bakery' THEN '🍞' WHEN 'Produce' THEN '🥦'
                       WHEN 'Meat' THEN '🥩' WHEN 'Canned' THEN '🥫' END AS emoji
FROM batches b JOIN product_types p ON p.id = b.product_type_id JOIN latest l ON l.batch_id = b.id
WHERE b.discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= b.discard_at AND b.quantity_remaining > 0
