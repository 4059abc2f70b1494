WITH weeks AS (
    SELECT DISTINCT artist, user_id, date_trunc('week', epoch_ms(ts))::DATE AS week_start
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND user_id <> ''
), firsts AS (
    SELECT artist, user_id, min(week_start) AS first_week FROM weeks GROUP BY ALL
), counts AS (
    SELECT artist, week_start, count(*) AS listeners,
           count(*) FILTER (week_start = first_week) AS new_listeners,
           count(*) FILTER (week_start > first_week) AS returning_listeners
    FROM weeks JOIN firsts USING (artist, user_id)
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM firsts f
           WHERE f.artist = c.artist AND f.first_week <= c.week_start) AS listeners_to_date
FROM counts c
