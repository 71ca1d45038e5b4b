-- Volume per symbol and calendar date, all hours.
SELECT symbol, CAST(timestamp AS DATE) AS date, CAST(sum(volume) AS BIGINT) AS volume
FROM candle_store
GROUP BY 1, 2
