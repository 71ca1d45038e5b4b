-- Stored candles updated from the feed's winners; no keys added.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY received_at DESC, batch_id DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM candle_feed),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT s.id, s.symbol, s.timestamp,
       CASE WHEN w.symbol IS NULL THEN s.open ELSE w.open END AS open,
       CASE WHEN w.symbol IS NULL THEN s.high ELSE w.high END AS high,
       CASE WHEN w.symbol IS NULL THEN s.low ELSE w.low END AS low,
       CASE WHEN w.symbol IS NULL THEN s.close ELSE w.close END AS close,
       CASE WHEN w.symbol IS NULL THEN s.volume ELSE w.volume END AS volume
FROM candle_store s LEFT JOIN w ON s.symbol = w.symbol AND s.timestamp = w.timestamp
