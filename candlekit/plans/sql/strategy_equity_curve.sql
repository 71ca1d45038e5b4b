-- Signals held for five daily bars each, as an account that follows the mean return of all positions.
WITH new AS (
  SELECT symbol, date_trunc('day', timestamp) AS bucket, min(low) AS low, arg_max_null(close, timestamp) AS close
  FROM candle_store WHERE (hour(timestamp)*3600 + minute(timestamp)*60 + second(timestamp)) BETWEEN 34260 AND 57599 GROUP BY 1, 2),
bars AS (
  SELECT * FROM new UNION ALL
  SELECT symbol, bucket, low, close FROM bar_archive a WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = a.symbol AND n.bucket = a.bucket)),
b AS (
  SELECT *, CAST(bucket AS DATE) AS d, row_number() OVER w AS i, close / lag(close) OVER w - 1 AS change
  FROM bars WHERE isfinite(close) AND close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY bucket)),
days AS (
  SELECT s.strategy_id, h.d AS date, count(*) AS positions, avg(CASE s.cross_trend WHEN 'up' THEN h.change ELSE -h.change END) AS day_return
  FROM signal_history s JOIN b e ON e.symbol = s.symbol AND e.d = s.date
  JOIN b x ON x.symbol = s.symbol AND x.i = e.i + 5 JOIN b h ON h.symbol = s.symbol AND h.i BETWEEN e.i + 1 AND e.i + 5
  WHERE s.cross_trend IN ('up', 'down') GROUP BY ALL),
e AS (SELECT *, product(1 + day_return) OVER (PARTITION BY strategy_id ORDER BY date) AS equity FROM days)
SELECT *, 1 - equity / greatest(1, max(equity) OVER (PARTITION BY strategy_id ORDER BY date)) AS drawdown FROM e
