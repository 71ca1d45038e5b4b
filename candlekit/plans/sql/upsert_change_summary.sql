-- Per candle date: keys an upsert of the feed would insert, change or keep.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY received_at DESC, batch_id DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM candle_feed),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT CAST(w.timestamp AS DATE) AS date,
       count(*) FILTER (WHERE s.id IS NULL) AS new_keys,
       count(*) FILTER (WHERE s.id IS NOT NULL AND NOT (
         w.open IS NOT DISTINCT FROM s.open AND w.high IS NOT DISTINCT FROM s.high AND
         w.low IS NOT DISTINCT FROM s.low AND w.close IS NOT DISTINCT FROM s.close AND
         w.volume IS NOT DISTINCT FROM s.volume)) AS changed_keys,
       count(*) FILTER (WHERE s.id IS NOT NULL AND
         w.open IS NOT DISTINCT FROM s.open AND w.high IS NOT DISTINCT FROM s.high AND
         w.low IS NOT DISTINCT FROM s.low AND w.close IS NOT DISTINCT FROM s.close AND
         w.volume IS NOT DISTINCT FROM s.volume) AS unchanged_keys
FROM w LEFT JOIN candle_store s ON s.symbol = w.symbol AND s.timestamp = w.timestamp
GROUP BY 1
