-- Market-hours candles rolled up into 1h bars aligned to 09:30.
WITH c AS (SELECT *, hour(timestamp) * 60 + minute(timestamp) AS m FROM candle_store WHERE (hour(timestamp)*3600 + minute(timestamp)*60 + second(timestamp)) BETWEEN 34260 AND 57599)
SELECT symbol,
       CAST(CAST(timestamp AS DATE) AS TIMESTAMP)
         + to_minutes(CAST(570 + floor((m - 570) / 60) * 60 AS BIGINT)) AS bucket,
       arg_min_null(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, timestamp) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM c GROUP BY 1, 2
