-- Each symbol's newest candle, ranked newest first.
WITH l AS (SELECT symbol, max(timestamp) AS latest_timestamp FROM candle_store GROUP BY 1)
SELECT symbol, latest_timestamp, CAST(latest_timestamp AS DATE) AS latest_date,
       CAST(row_number() OVER (ORDER BY latest_timestamp DESC, symbol) - 1 AS INTEGER) AS position
FROM l
