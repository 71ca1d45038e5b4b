-- Volume per symbol from 09:30 to 10:30 inclusive on 2025-03-10.
SELECT symbol, CAST(sum(volume) AS BIGINT) AS volume FROM candle_store WHERE timestamp BETWEEN TIMESTAMP '2025-03-10 09:30:00' AND TIMESTAMP '2025-03-10 10:30:00' AND CAST(timestamp AS DATE) = DATE '2025-03-10' GROUP BY 1
