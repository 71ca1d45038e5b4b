SELECT symbol, CAST(sum(volume) AS BIGINT) AS volume FROM candle_store
WHERE timestamp BETWEEN TIMESTAMP '2025-01-15 11:00:00' AND TIMESTAMP '2025-03-11 14:30:00' GROUP BY 1
