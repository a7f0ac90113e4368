-- Each distinct snapshot beside the previous one of its shipment.
WITH d AS (SELECT DISTINCT id, batch_id, calculated_at, discounted_price FROM discount_events),
l AS (
  SELECT *, lag(id) OVER w AS previous_id, lag(discounted_price) OVER w AS previous_price,
         lag(calculated_at) OVER w AS previous_at
  FROM d WINDOW w AS (PARTITION BY batch_id ORDER BY calculated_at, id)
)
SELECT id, batch_id, calculated_at, discounted_price, previous_id, previous_price,
       CAST(discounted_price - previous_price AS DECIMAL(11,2)) AS price_change,
       CAST(floor((epoch_us(calculated_at) - epoch_us(previous_at)) / 1000000) AS BIGINT)
         AS seconds_since_previous
FROM l
