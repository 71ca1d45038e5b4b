-- Id bounds of the export as of 2025-03-12.
SELECT DATE '2025-03-10' AS lower_day, DATE '2025-03-11' AS upper_day,
       coalesce(max(id) FILTER (WHERE CAST(timestamp AS DATE) = DATE '2025-03-10'),
                max(id) FILTER (WHERE CAST(timestamp AS DATE) < DATE '2025-03-10')) AS lower_id,
       max(id) AS upper_id
FROM candle_store
