-- Mean session volume over the 3 latest completed dates with data, as of 2025-03-12 15:00.
WITH c AS (SELECT * FROM candle_store WHERE timestamp <= TIMESTAMP '2025-03-12 15:00:00'),
syms AS (SELECT DISTINCT symbol FROM c),
daily AS (
  SELECT symbol, CAST(timestamp AS DATE) AS d, sum(volume) FILTER (WHERE TRUE ) AS v
  FROM c WHERE CAST(timestamp AS DATE) <= DATE '2025-03-11' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d DESC) AS rn FROM daily),
agg AS (SELECT symbol, sum(v) AS s, count(v) AS k FROM ranked WHERE rn <= 3 GROUP BY 1)
SELECT syms.symbol,
       CASE WHEN coalesce(agg.k, 0) = 0 THEN 0.0 ELSE round_even(agg.s / agg.k, 5) END AS avg_volume
FROM syms LEFT JOIN agg USING (symbol)
