-- Checkpoint elements: each symbol's newest candle time, newest first.
WITH l AS (SELECT symbol, max(timestamp) AS t FROM candle_store GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY t DESC, symbol) - 1 AS INTEGER) AS position, symbol,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM l
