-- Product rows accepted for insertion (created_at defaulted to 2024-02-01 00:00 UTC).
WITH r AS (
  SELECT DISTINCT id, name, category, buy_cost, optimal_price, days_until_start_of_discount,
         days_until_discard, coalesce(created_at, TIMESTAMPTZ '2024-02-01 00:00:00+00') AS created_at
  FROM product_types
), v AS (SELECT id, count(*) AS n FROM r GROUP BY id)
SELECT r.* FROM r JOIN v ON v.id = r.id
WHERE v.n = 1
  AND r.id IS NOT NULL AND r.name IS NOT NULL AND r.category IS NOT NULL AND r.buy_cost IS NOT NULL
  AND r.optimal_price IS NOT NULL AND r.days_until_start_of_discount IS NOT NULL
  AND r.days_until_discard IS NOT NULL
  AND r.buy_cost > 0 AND r.optimal_price > r.buy_cost AND r.days_until_start_of_discount >= 0
  AND r.days_until_discard > r.days_until_start_of_discount
