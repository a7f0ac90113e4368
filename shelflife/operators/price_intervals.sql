WITH instants AS (
    SELECT batch_id, calculated_at, max_by({'price': discounted_price}, id).price AS price
    FROM discount_events GROUP BY 1, 2),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS starts
    FROM instants WINDOW w AS (PARTITION BY batch_id ORDER BY calculated_at)),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY batch_id ORDER BY calculated_at) AS run FROM flagged),
periods AS (
    SELECT batch_id, run, min(calculated_at) AS from_at, any_value(price) AS price, count(*) AS snapshot_times
    FROM runs GROUP BY 1, 2)
SELECT batch_id, from_at, lead(from_at) OVER (PARTITION BY batch_id ORDER BY from_at) AS to_at, price, snapshot_times
FROM periods
