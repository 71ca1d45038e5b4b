-- Market-hours mean over each symbol's 3 latest dates up to 2025-03-07.
WITH daily AS (
  SELECT symbol, CAST(timestamp AS DATE) AS d, sum(volume) FILTER (WHERE (hour(timestamp)*3600 + minute(timestamp)*60 + second(timestamp)) BETWEEN 34260 AND 57599) AS v
  FROM candle_store WHERE CAST(timestamp AS DATE) <= DATE '2025-03-07' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d DESC) AS rn FROM daily),
agg AS (SELECT symbol, sum(v) FILTER (WHERE rn <= 3) AS s, count(v) FILTER (WHERE rn <= 3) AS k FROM r GROUP BY 1)
SELECT symbol, CASE WHEN k = 0 THEN 0.0 ELSE round_even(s / k, 5) END AS avg_volume FROM agg
