WITH counts AS (
    SELECT date_trunc('hour', requested_at) AS hour, batch_id, count(DISTINCT request_id) AS requests
    FROM price_requests WHERE batch_id > 0 GROUP BY 1, 2)
SELECT hour, batch_id, requests, total / shipments AS hour_average
FROM counts JOIN (SELECT hour, sum(requests) AS total, count(*) AS shipments FROM counts GROUP BY 1) USING (hour)
WHERE requests * shipments >= 3 * total
