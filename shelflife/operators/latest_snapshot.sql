-- Newest snapshot per shipment: greatest calculated_at, then greatest id.
SELECT batch_id, id, discount_percentage, discounted_price, calculated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY calculated_at DESC, id DESC) AS rn
  FROM discount_events
) ranked
WHERE rn = 1
