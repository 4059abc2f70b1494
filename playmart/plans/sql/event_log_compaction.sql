SELECT min(arrival_no) AS arrival_no, epoch_ms(ts)::DATE AS event_date, count(*) AS copies,
       * EXCLUDE (arrival_no, file_path, file_date)
FROM listen_log
GROUP BY ALL
