-- Candles of February 2025 labelled with the vendor month key.
SELECT *, '2025-02' AS month FROM candle_store
WHERE timestamp >= TIMESTAMP '2025-02-01 00:00:00' AND timestamp < TIMESTAMP '2025-03-01 00:00:00'
