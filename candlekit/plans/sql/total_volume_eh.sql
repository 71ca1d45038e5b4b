-- Session volume on each symbol's own latest date, as of 2025-03-12 15:00.
WITH c AS (SELECT * FROM candle_store WHERE timestamp <= TIMESTAMP '2025-03-12 15:00:00'),
latest AS (SELECT symbol, CAST(max(timestamp) AS DATE) AS d FROM c GROUP BY 1)
SELECT l.symbol, CAST(coalesce(sum(c.volume), 0) AS BIGINT) AS total_volume
FROM latest l
LEFT JOIN c ON c.symbol = l.symbol AND CAST(c.timestamp AS DATE) = l.d 
GROUP BY l.symbol
