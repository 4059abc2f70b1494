WITH logged AS (
    SELECT user_id, date_trunc('second', epoch_ms(ts)) AS start_time, session_id,
           bool_or(EXISTS (FROM stored_songs WHERE title = song)) AS listed
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
    GROUP BY 1, 2, 3
), fact AS (
    SELECT DISTINCT user_id, start_time, session_id FROM stored_songplays
)
SELECT coalesce(l.start_time, f.start_time)::DATE AS play_date,
       count(*) FILTER (l.user_id = f.user_id) AS in_both,
       count(*) FILTER (f.user_id IS NULL AND listed) AS loadable,
       count(*) FILTER (f.user_id IS NULL AND NOT listed) AS uncatalogued,
       count(*) FILTER (l.user_id IS NULL) AS unlogged
FROM logged l FULL JOIN fact f
    ON l.user_id = f.user_id AND l.start_time = f.start_time
   AND l.session_id IS NOT DISTINCT FROM f.session_id
GROUP BY 1
