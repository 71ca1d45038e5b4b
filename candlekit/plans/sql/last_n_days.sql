-- Candles on each symbol's 3 latest dates with data.
WITH d AS (SELECT DISTINCT symbol, CAST(timestamp AS DATE) AS d FROM candle_store),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d DESC) AS rn FROM d)
SELECT c.* FROM candle_store c
JOIN r ON c.symbol = r.symbol AND CAST(c.timestamp AS DATE) = r.d
WHERE r.rn <= 3
