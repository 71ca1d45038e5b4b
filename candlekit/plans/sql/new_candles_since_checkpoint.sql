-- Feed rows after their symbol's newest stored candle, and all rows of new symbols.
WITH cp AS (SELECT symbol, max(timestamp) AS t FROM candle_store GROUP BY 1)
SELECT f.* FROM candle_feed f LEFT JOIN cp ON cp.symbol = f.symbol
WHERE cp.t IS NULL OR f.timestamp > cp.t
