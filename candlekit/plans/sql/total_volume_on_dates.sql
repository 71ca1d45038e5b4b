-- All-hours volume over each symbol's 3 latest dates up to 2025-03-07.
WITH daily AS (
  SELECT symbol, CAST(timestamp AS DATE) AS d, sum(volume) AS v
  FROM candle_store WHERE CAST(timestamp AS DATE) <= DATE '2025-03-07' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d DESC) AS rn FROM daily)
SELECT symbol, CAST(sum(v) FILTER (WHERE rn <= 3) AS BIGINT) AS total_volume FROM r GROUP BY 1
