-- Every stored signal with the price, relative volume and ownership known on its date.
WITH new AS (
  SELECT symbol, date_trunc('day', timestamp) AS bucket, min(low) AS low, arg_max_null(close, timestamp) AS close
  FROM candle_store WHERE (hour(timestamp)*3600 + minute(timestamp)*60 + second(timestamp)) BETWEEN 34260 AND 57599 GROUP BY 1, 2),
bars AS (
  SELECT * FROM new UNION ALL
  SELECT symbol, bucket, low, close FROM bar_archive a WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = a.symbol AND n.bucket = a.bucket)),
daily AS (SELECT symbol, CAST(timestamp AS DATE) AS d, sum(volume) AS v FROM candle_store GROUP BY ALL),
s AS (SELECT *, row_number() OVER () AS n FROM signal_history),
price AS (
  SELECT s.n, max_by(CAST(b.bucket AS DATE), b.bucket) FILTER (WHERE isfinite(b.close)) AS close_date,
         max_by(b.close, b.bucket) FILTER (WHERE isfinite(b.close)) AS close, min(b.low) FILTER (WHERE isfinite(b.low)) AS low_52w
  FROM s JOIN bars b ON b.symbol = s.symbol AND CAST(b.bucket AS DATE) BETWEEN s.date - 364 AND s.date GROUP BY ALL),
ranked AS (
  SELECT s.n, v, row_number() OVER (PARTITION BY s.n ORDER BY d DESC) AS rn FROM s JOIN daily ON daily.symbol = s.symbol AND d <= s.date),
vol AS (
  SELECT n, coalesce(max(v) FILTER (WHERE rn = 1), 0) AS total, CASE WHEN count(v) = 0 THEN 0 ELSE round_even(sum(v) / count(v), 5) END AS avg
  FROM ranked WHERE rn <= 3 GROUP BY 1),
own AS (
  SELECT s.n, h.* EXCLUDE (strategy_id, symbol), row_number() OVER (PARTITION BY s.n ORDER BY h.date DESC, h.strategy_id DESC) AS rn
  FROM s JOIN holdings h ON h.symbol = s.symbol AND CAST(h.date AS DATE) <= s.date)
SELECT s.strategy_id, s.date, s.symbol, s.cross_trend, p.close_date, p.close, p.low_52w,
       CASE WHEN p.low_52w > 0 THEN (p.close - p.low_52w) * 100 / p.low_52w END AS distance_pct,
       CASE WHEN vol.avg != 0 THEN round_even(vol.total / vol.avg, 7) END AS rvol_eh, own.date AS snapshot_at, own.p_insider, own.p_inst, own.n_inst
FROM s LEFT JOIN (SELECT * FROM price WHERE close IS NOT NULL AND low_52w IS NOT NULL) p USING (n)
LEFT JOIN vol USING (n) LEFT JOIN own ON own.n = s.n AND own.rn = 1
