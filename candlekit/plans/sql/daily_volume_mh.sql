-- Market-hours volume per symbol and calendar date; every date with a candle appears.
SELECT symbol, CAST(timestamp AS DATE) AS date,
       CAST(sum(volume) FILTER (WHERE (hour(timestamp)*3600 + minute(timestamp)*60 + second(timestamp)) BETWEEN 34260 AND 57599) AS BIGINT) AS volume
FROM candle_store
GROUP BY 1, 2
