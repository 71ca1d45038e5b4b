-- First and last candle of each symbol-day and a readable span.
WITH d AS (
  SELECT symbol, CAST(timestamp AS DATE) AS date, min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM candle_store GROUP BY 1, 2),
s AS (SELECT *, CAST(epoch(last_ts) - epoch(first_ts) AS BIGINT) AS span_seconds FROM d)
SELECT *,
  CASE WHEN span_seconds < 60 THEN CAST(span_seconds AS VARCHAR) || ' seconds'
       WHEN span_seconds < 3600 THEN
         (CASE WHEN span_seconds % 60 = 0 THEN CAST(span_seconds // 60 AS VARCHAR)
               ELSE format('{:.1f}', span_seconds / 60.0) END) || ' minutes'
       ELSE (CASE WHEN span_seconds % 3600 = 0 THEN CAST(span_seconds // 3600 AS VARCHAR)
                  ELSE format('{:.1f}', span_seconds / 3600.0) END) || ' hours' END AS span_label
FROM s
