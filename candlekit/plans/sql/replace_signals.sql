-- Strategy 2's signals of 2025-03-07 replaced by that day's first hit per symbol.
WITH batch AS (SELECT * FROM screen_hits WHERE strategy_id = 2 AND run_date = DATE '2025-03-07'),
first AS (
  SELECT symbol, cross_trend
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY hit_id) AS rn FROM batch)
  WHERE rn = 1)
SELECT strategy_id, date, symbol, cross_trend FROM signal_history
WHERE NOT (strategy_id = 2 AND date = DATE '2025-03-07')
UNION ALL
SELECT CAST(2 AS INTEGER), DATE '2025-03-07', symbol, cross_trend FROM first
