-- Status of every shipment at 2024-02-01 00:00 UTC.
SELECT id AS batch_id,
       CASE WHEN TIMESTAMPTZ '2024-02-01 00:00:00+00' < discount_starts_at THEN 'fresh'
            WHEN discount_starts_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
                 AND TIMESTAMPTZ '2024-02-01 00:00:00+00' <= discard_at THEN 'discounting'
            ELSE 'expired' END AS status
FROM batches
