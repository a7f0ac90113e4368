-- Urgency and countdown text of every shipment at 2024-02-01 00:00 UTC.
WITH m AS (
  SELECT id AS batch_id, epoch_ms(discard_at) - epoch_ms(TIMESTAMPTZ '2024-02-01 00:00:00+00') AS ms
  FROM batches
), p AS (
  SELECT *, ms // 1000 AS s FROM m
)
SELECT batch_id,
       CASE WHEN ms < 14400000 THEN 'critical' WHEN ms < 86400000 THEN 'warning' ELSE 'ok' END AS urgency,
       CASE WHEN ms <= 0 THEN 'Expired'
            WHEN s // 86400 > 0 THEN printf('%dd %dh', s // 86400, (s % 86400) // 3600)
            WHEN (s % 86400) // 3600 > 0 THEN printf('%dh %dm', (s % 86400) // 3600, (s % 3600) // 60)
            ELSE printf('%dm', (s % 3600) // 60) END AS countdown
FROM p
