WITH seconds AS (
    SELECT date_trunc('second', epoch_ms(ts)) AS t, min(file_date) AS delivered
    FROM listen_log
    WHERE ts IS NOT NULL
    GROUP BY 1
)
SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week,
       month(t)::INT AS month, year(t)::INT AS year, dayofweek(t)::INT AS weekday,
       if(delivered < DATE '2025-01-01', 1, 2) AS load_no
FROM seconds
