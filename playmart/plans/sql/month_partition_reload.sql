SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month,
       count(*) FILTER (file_date < DATE '2025-01-01') AS rows_before, count(*) AS rows_after,
       bool_or(file_date >= DATE '2025-01-01') AS rewritten
FROM listen_log
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1, 2
