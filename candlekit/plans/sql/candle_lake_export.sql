-- Every candle with its date parts.
SELECT *, CAST(timestamp AS DATE) AS date, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, CAST(day(timestamp) AS INTEGER) AS day FROM candle_store
