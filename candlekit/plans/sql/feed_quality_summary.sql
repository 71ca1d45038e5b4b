-- Rows, keys, repeats and doubtful rows per fetched batch.
SELECT batch_id, max(received_at) AS received_at,
       count(*) AS rows,
       count(DISTINCT (symbol, timestamp)) AS keys,
       count(*) - count(DISTINCT (symbol, timestamp, open, high, low, close, volume, received_at)) AS repeats,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS null_rows,
       count(*) FILTER (WHERE coalesce(isnan(open), false) OR coalesce(isnan(high), false)
                           OR coalesce(isnan(low), false) OR coalesce(isnan(close), false)) AS nan_rows,
       count(*) FILTER (WHERE NOT isnan(high) AND NOT isnan(low) AND high < low) AS inverted_rows,
       count(*) FILTER (WHERE isodow(timestamp) IN (6, 7)) AS weekend_rows
FROM candle_feed GROUP BY batch_id
