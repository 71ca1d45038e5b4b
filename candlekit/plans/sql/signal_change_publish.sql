-- One message for each signal that storing the screener's runs adds, changes or withdraws.
WITH runs AS (SELECT DISTINCT strategy_id, run_date AS date FROM screen_hits),
new AS (SELECT strategy_id, run_date AS date, symbol, arg_min_null(cross_trend, hit_id) AS trend FROM screen_hits GROUP BY ALL),
old AS (SELECT h.strategy_id, h.date, h.symbol, h.cross_trend AS trend FROM signal_history h JOIN runs USING (strategy_id, date)),
c AS (
  SELECT strategy_id, date, symbol, old.trend AS old_trend, new.trend AS new_trend,
         CASE WHEN old.symbol IS NULL THEN 'added' WHEN new.symbol IS NULL THEN 'withdrawn'
              WHEN old.trend IS DISTINCT FROM new.trend THEN 'changed' END AS change
  FROM old FULL JOIN new USING (strategy_id, date, symbol))
SELECT strategy_id, date, symbol, change, old_trend, new_trend,
       CAST(json_object('strategy_id', strategy_id, 'date', CAST(date AS VARCHAR), 'symbol', symbol, 'change', change,
                        'old_trend', old_trend, 'new_trend', new_trend) AS VARCHAR) AS message
FROM c WHERE change IS NOT NULL
