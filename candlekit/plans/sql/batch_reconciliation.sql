-- Each fetched batch beside the stored candles of the time range it covers.
WITH m AS (SELECT batch_id, symbol, timestamp, max(volume) AS v FROM candle_feed GROUP BY ALL),
b AS (
  SELECT batch_id, symbol, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS candles,
         CAST(coalesce(sum(v), 0) AS BIGINT) AS volume
  FROM m GROUP BY ALL)
SELECT b.*, count(s.id) AS stored_candles, CAST(coalesce(sum(s.volume), 0) AS BIGINT) AS stored_volume
FROM b LEFT JOIN candle_store s ON s.symbol = b.symbol AND s.timestamp BETWEEN b.first_time AND b.last_time
GROUP BY ALL
