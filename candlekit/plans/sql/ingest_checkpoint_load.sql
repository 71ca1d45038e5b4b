-- The checkpoint read back: each symbol's newest candle time (to the second).
SELECT symbol, CAST(date_trunc('second', max(timestamp)) AS TIMESTAMP) AS timestamp FROM candle_store GROUP BY 1
