WITH instants AS (
    SELECT DISTINCT epoch_ms(ts) AS t FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week,
       month(t)::INT AS month, year(t)::INT AS year, (isodow(t) - 1)::INT AS weekday,
       dayofweek(t)::INT AS weekday_sun0, (dayofweek(t) + 1)::INT AS weekday_sun1
FROM instants
