-- Deals per category at each UTC midnight from 2024-01-02 to 2024-02-01, from snapshot history.
WITH days AS (
  SELECT range AS as_of
  FROM range(TIMESTAMPTZ '2024-01-02 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00' + INTERVAL '1 second',
             INTERVAL '1 day')
), first_seen AS (SELECT batch_id, min(calculated_at) AS first_at FROM discount_events GROUP BY batch_id)
SELECT days.as_of, p.category, count(*) AS deals, CAST(sum(b.quantity_remaining) AS BIGINT) AS units
FROM batches b JOIN product_types p ON p.id = b.product_type_id
JOIN first_seen f ON f.batch_id = b.id
JOIN days ON b.discount_starts_at <= days.as_of AND days.as_of <= b.discard_at AND f.first_at <= days.as_of
WHERE b.quantity_remaining > 0
GROUP BY 1, 2
