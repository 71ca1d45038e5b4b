-- Each candle date and the weekday before it.
WITH d AS (SELECT DISTINCT CAST(timestamp AS DATE) AS date FROM candle_store)
SELECT date, CAST(date - CASE isodow(date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS DATE) AS last_trading_day
FROM d
