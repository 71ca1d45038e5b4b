-- Latest-date session volume over the rounded 3-day average, as of 2025-03-12 15:00.
WITH c AS (SELECT * FROM candle_store WHERE timestamp <= TIMESTAMP '2025-03-12 15:00:00'),
latest AS (SELECT symbol, CAST(max(timestamp) AS DATE) AS d FROM c GROUP BY 1),
tot AS (
  SELECT l.symbol, CAST(coalesce(sum(c.volume), 0) AS BIGINT) AS total_volume
  FROM latest l LEFT JOIN c ON c.symbol = l.symbol AND CAST(c.timestamp AS DATE) = l.d 
  GROUP BY l.symbol),
daily AS (
  SELECT symbol, CAST(timestamp AS DATE) AS d, sum(volume) FILTER (WHERE TRUE ) AS v
  FROM c WHERE CAST(timestamp AS DATE) <= DATE '2025-03-11' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d DESC) AS rn FROM daily),
agg AS (SELECT symbol, sum(v) AS s, count(v) AS k FROM ranked WHERE rn <= 3 GROUP BY 1),
av AS (
  SELECT tot.symbol, tot.total_volume,
         CASE WHEN coalesce(agg.k, 0) = 0 THEN 0.0 ELSE round_even(agg.s / agg.k, 5) END AS avg_volume
  FROM tot LEFT JOIN agg USING (symbol))
SELECT symbol, total_volume, avg_volume,
       CASE WHEN avg_volume = 0 THEN NULL ELSE round_even(total_volume / avg_volume, 7) END AS rvol
FROM av
