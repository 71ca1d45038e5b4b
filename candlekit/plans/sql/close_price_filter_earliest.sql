-- Daily bars of the symbols whose earliest close lies in [10, 50].
WITH bars AS (
  SELECT symbol, date_trunc('day', timestamp) AS bucket, arg_min_null(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, timestamp) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM candle_store WHERE (hour(timestamp)*3600 + minute(timestamp)*60 + second(timestamp)) BETWEEN 34260 AND 57599 GROUP BY 1, 2),
deciding AS (SELECT symbol, arg_min_null(close, bucket) AS c FROM bars GROUP BY 1)
SELECT bars.symbol, bucket, open, high, low, close, volume
FROM bars JOIN deciding ON bars.symbol = deciding.symbol
WHERE NOT isnan(deciding.c) AND deciding.c BETWEEN 10 AND 50
