-- Market-hours candles rolled up into daily bars.
SELECT symbol, date_trunc('day', timestamp) AS bucket, arg_min_null(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, timestamp) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM candle_store WHERE (hour(timestamp)*3600 + minute(timestamp)*60 + second(timestamp)) BETWEEN 34260 AND 57599 GROUP BY 1, 2
