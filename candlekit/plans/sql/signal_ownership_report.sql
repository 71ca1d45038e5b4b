-- Every signal with its strategy's latest ownership snapshot of the signal date.
WITH snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY strategy_id, symbol, CAST(date AS DATE) ORDER BY date DESC) AS rn
    FROM holdings)
  WHERE rn = 1)
SELECT s.strategy_id, s.date, s.symbol, s.cross_trend, h.date AS snapshot_at, h.p_insider, h.p_inst, h.n_inst
FROM signal_history s
LEFT JOIN snap h ON h.strategy_id = s.strategy_id AND h.symbol = s.symbol AND CAST(h.date AS DATE) = s.date
