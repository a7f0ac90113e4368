-- Disposal rows and units per method, in the declared method order.
SELECT disposal_method, count(*) AS batches, CAST(sum(quantity_disposed) AS BIGINT) AS total_units
FROM disposal_log
GROUP BY disposal_method
ORDER BY CASE disposal_method WHEN 'discarded' THEN 1 WHEN 'donated' THEN 2
                              WHEN 'animal_feed' THEN 3 ELSE 4 END, disposal_method
