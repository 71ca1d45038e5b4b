-- First hit of each symbol in every screener run.
SELECT hit_id, strategy_id, run_date, symbol, cross_trend, detected_at
FROM (SELECT *, row_number() OVER (PARTITION BY strategy_id, run_date, symbol ORDER BY hit_id) AS rn FROM screen_hits)
WHERE rn = 1
