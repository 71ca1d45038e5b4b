-- Days whose first open is at least 5% above the previous date's last close.
WITH d AS (
  SELECT symbol, CAST(timestamp AS DATE) AS date,
         arg_min_null(open, timestamp) AS open, arg_max_null(close, timestamp) AS last_close
  FROM candle_store GROUP BY 1, 2),
p AS (
  SELECT *, lag(date) OVER w AS prev_date, lag(last_close) OVER w AS prev_close
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date)),
q AS (
  SELECT *, CAST(round(open, 8) AS DECIMAL(30, 8)) AS o8, CAST(round(prev_close, 8) AS DECIMAL(30, 8)) AS p8
  FROM p WHERE NOT isnan(open) AND NOT isnan(prev_close))
SELECT symbol, date, prev_date, prev_close, open, (open - prev_close) * 100 / prev_close AS gap_pct
FROM q WHERE o8 > p8 AND p8 > 0 AND (o8 - p8) * 100 >= 5 * p8
