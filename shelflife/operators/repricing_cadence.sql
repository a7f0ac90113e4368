-- Per shipment: snapshots, distinct instants, first and last instant, longest gap in seconds.
WITH d AS (SELECT DISTINCT * FROM discount_events),
i AS (SELECT batch_id, calculated_at, count(DISTINCT id) AS n FROM d GROUP BY 1, 2),
l AS (SELECT *, lag(calculated_at) OVER (PARTITION BY batch_id ORDER BY calculated_at) AS previous_at FROM i)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS snapshots, count(*) AS instants,
       min(calculated_at) AS first_at, max(calculated_at) AS last_at,
       max(CAST(floor((epoch_us(calculated_at) - epoch_us(previous_at)) / 1000000) AS BIGINT))
         AS max_gap_seconds
FROM l GROUP BY batch_id
