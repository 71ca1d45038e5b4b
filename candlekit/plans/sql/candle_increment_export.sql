-- Candles with lower_id < id <= upper_id, with their date parts (the lake starts empty).
WITH b AS (SELECT DATE '2025-03-10' AS lower_day, DATE '2025-03-11' AS upper_day,
       coalesce(max(id) FILTER (WHERE CAST(timestamp AS DATE) = DATE '2025-03-10'),
                max(id) FILTER (WHERE CAST(timestamp AS DATE) < DATE '2025-03-10')) AS lower_id,
       max(id) AS upper_id
FROM candle_store)
SELECT c.*, CAST(timestamp AS DATE) AS date, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, CAST(day(timestamp) AS INTEGER) AS day FROM candle_store c, b
WHERE (b.lower_id IS NULL OR c.id > b.lower_id) AND c.id <= b.upper_id
