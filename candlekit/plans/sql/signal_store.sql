-- Every screener run replaces its (strategy_id, date) slice with the first hit per symbol.
WITH runs AS (SELECT DISTINCT strategy_id, run_date FROM screen_hits),
first AS (
  SELECT strategy_id, run_date, symbol, cross_trend
  FROM (SELECT *, row_number() OVER (PARTITION BY strategy_id, run_date, symbol ORDER BY hit_id) AS rn FROM screen_hits)
  WHERE rn = 1)
SELECT h.strategy_id, h.date, h.symbol, h.cross_trend FROM signal_history h
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.strategy_id = h.strategy_id AND r.run_date = h.date)
UNION ALL
SELECT strategy_id, run_date, symbol, cross_trend FROM first
