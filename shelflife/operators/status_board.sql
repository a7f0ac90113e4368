-- Status, label and severity of every shipment at 2024-02-01 00:00 UTC.
WITH s AS (
  SELECT id AS batch_id,
         CASE WHEN TIMESTAMPTZ '2024-02-01 00:00:00+00' < discount_starts_at THEN 'fresh'
              WHEN discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
                   AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= discard_at THEN 'discounting'
              ELSE 'expired' END AS status
  FROM batches
)
SELECT batch_id, status,
       CASE status WHEN 'fresh' THEN 'Fresh' WHEN 'discounting' THEN 'On Discount' ELSE 'Expired' END AS label,
       CASE status WHEN 'fresh' THEN 'success' WHEN 'discounting' THEN 'warning' ELSE 'error' END AS severity
FROM s
