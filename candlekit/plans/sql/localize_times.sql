-- Holder page fetch times as wall-clock time in India.
SELECT page_id, fetched_at,
       CAST(timezone('Asia/Kolkata', fetched_at) AS TIMESTAMP) AS local_time,
       strftime(CAST(timezone('Asia/Kolkata', fetched_at) AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS local_text
FROM holder_pages
